WITH outcomes AS MATERIALIZED (FROM ${retention_offer_outcomes}), fractions AS (
  SELECT a.offer, a.customers, (a.total_cost * 100)::HUGEINT AS cents,
         c.churned_customers * a.customers - a.churned_customers * c.customers AS saved,
         a.customers * c.customers AS pairs
  FROM outcomes a JOIN outcomes c ON c.offer = 'control' AND a.offer != 'control'
), terms AS (
  -- Rounded in whole numbers, because DuckDB divides decimals as doubles.
  SELECT offer,
         (sign(saved) * ((20000 * abs(saved) + pairs) // (2 * pairs)))::INT * 0.0001 AS effect,
         (sign(cents) * ((2 * abs(cents) + customers) // (2 * customers)))::BIGINT * 0.01 AS price
  FROM fractions
), candidates AS (
  SELECT customer_id, offer = 'control' AS is_control, sum(monthly_charges) AS monthly_charges
  FROM ${retention_offer_assignment} a JOIN subscriptions USING (customer_id)
  WHERE NOT EXISTS (FROM retention_offers o
                    WHERE o.customer_id = a.customer_id AND offered_at >= DATE '2024-04-02')
  GROUP BY ALL
), valued AS (
  SELECT candidates.*, offer AS best_offer, price,
         (12 * monthly_charges * effect - price)::DECIMAL(38,6) AS expected_gain
  FROM candidates LEFT JOIN terms ON true
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY expected_gain DESC, offer) = 1
), queued AS (
  SELECT *, 0.1 * sum(monthly_charges) OVER () AS budget,
         CASE WHEN expected_gain > 0 THEN
           sum(if(is_control, 0, price)) OVER (ORDER BY expected_gain DESC, customer_id)
         END AS running_cost
  FROM valued
)
SELECT customer_id, monthly_charges, best_offer, expected_gain, running_cost,
       CASE WHEN running_cost IS NULL OR running_cost > budget THEN 'none'
            WHEN is_control THEN 'control' ELSE best_offer END AS action
FROM queued
