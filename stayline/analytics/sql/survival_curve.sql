WITH lives AS (
  SELECT customer_segment, ifnull(churn_date <= DATE '2024-06-30', false) AS ended,
         (if(ended, churn_date, DATE '2024-06-30') - start_date)::INT AS duration_days
  FROM subscriptions JOIN customers USING (customer_id)
), endings AS (
  SELECT customer_segment, duration_days, count(*) AS churned
  FROM lives WHERE ended AND duration_days >= 0 GROUP BY ALL
), exposed AS (
  SELECT customer_segment, duration_days,
         (SELECT count(*) FROM lives l
          WHERE l.customer_segment IS NOT DISTINCT FROM e.customer_segment
            AND l.duration_days >= e.duration_days) AS at_risk,
         churned
  FROM endings e
)
SELECT *, product(1 - churned / at_risk) OVER (PARTITION BY customer_segment ORDER BY duration_days)
          AS survival
FROM exposed
