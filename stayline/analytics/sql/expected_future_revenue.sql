WITH contracts AS MATERIALIZED (
  SELECT *, ifnull(churn_date <= DATE '2024-06-30', false) AS ended,
         age(if(ended, churn_date, DATE '2024-06-30'), start_date) AS span,
         12 * year(span) + month(span) AS months
  FROM subscriptions JOIN customers USING (customer_id)
  WHERE start_date <= if(ended, churn_date, DATE '2024-06-30')
), coming AS (
  SELECT *, months + unnest(range(12)) AS at_age FROM contracts WHERE NOT ended
), chances AS (
  SELECT *, (SELECT 1 - ifnull(avg((o.ended AND o.months = c.at_age)::INT), 0) FROM contracts o
             WHERE o.customer_segment IS NOT DISTINCT FROM c.customer_segment
               AND o.months >= c.at_age) AS stays
  FROM coming c
), bills AS (
  SELECT *, CASE
    WHEN churn_date IS NULL THEN product(stays) OVER (PARTITION BY subscription_id ORDER BY at_age)
    ELSE (at_age - months < (
      SELECT count(*) FROM ${billing_schedule} b
      WHERE b.subscription_id = chances.subscription_id AND billing_date > DATE '2024-06-30'))::INT
  END AS lasts FROM chances
)
SELECT customer_id, customer_segment, count(DISTINCT subscription_id) AS running_subscriptions,
       sum(monthly_charges) FILTER (at_age = months) AS monthly_charges,
       sum(monthly_charges * lasts) AS expected_revenue,
       sum(monthly_charges * (1 - lasts)) AS expected_loss
FROM bills GROUP BY ALL
