WITH entries AS (
  SELECT customer_id, amount, DATE '2024-06-30' - billing_date AS age FROM ${billing_schedule}
  UNION ALL
  -- Receipts count as older than every bill, so that they settle the oldest first.
  SELECT customer_id, -amount, 1000000 FROM payments
  WHERE payment_status = 'Success' AND payment_date <= DATE '2024-06-30'
), owed AS (
  SELECT customer_id, sum(amount) AS balance,
         least(balance, greatest(sum(amount) FILTER (age > 30), 0)) AS over_30,
         least(over_30, greatest(sum(amount) FILTER (age > 60), 0)) AS over_60,
         least(over_60, greatest(sum(amount) FILTER (age > 90), 0)) AS over_90
  FROM entries WHERE customer_id IS NOT NULL AND age >= 0 GROUP BY customer_id
)
SELECT customer_id, balance, balance - over_30 AS owed_0_to_30, over_30 - over_60 AS owed_31_to_60,
       over_60 - over_90 AS owed_61_to_90, over_90 AS owed_over_90
FROM owed WHERE balance > 0
