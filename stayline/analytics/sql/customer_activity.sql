-- Each customer's contracts, recent readings and payments as lists; `s`, `u` and `p` are the
-- numbers of rows that a left join to each would give.
WITH contracts AS (
  SELECT customer_id, list(monthly_charges) AS charges, list(total_charges) AS totals,
         list(is_active::INT) AS active, list(churn_date) AS churns,
         list(paperless_billing) AS paperless
  FROM subscriptions GROUP BY ALL
), readings AS (
  SELECT customer_id, list(data_usage_gb) AS volumes, list(call_minutes) AS calls,
         list(support_tickets) AS tickets, list(satisfaction_score) AS scores
  FROM usage_metrics WHERE record_date >= DATE '2024-03-30' GROUP BY ALL
), attempts AS (
  SELECT customer_id, list(late_fee) AS fees, list((payment_status = 'Failed')::INT) AS failed
  FROM payments GROUP BY ALL
)
SELECT *, coalesce(len(charges), 1) AS s, coalesce(len(scores), 1) AS u, coalesce(len(fees), 1) AS p
FROM customers LEFT JOIN contracts USING (customer_id) LEFT JOIN readings USING (customer_id)
     LEFT JOIN attempts USING (customer_id)
