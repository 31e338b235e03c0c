-- Quotients are cut off in integers at one extra place and then rounded, which is exact.
WITH totals AS (
  SELECT customer_segment, count(*) AS everyone, count(last_churn_date) AS gone,
         (sum(total_revenue) * 1000)::HUGEINT AS mills, count(total_revenue) AS paying,
         sum(customer_tenure_days)::BIGINT AS tenure
  FROM ${customer_ltv} GROUP BY ALL
)
SELECT customer_segment, everyone AS total_customers, gone AS churned_customers,
       round((100000 * gone // everyone) * 0.001, 2)::DECIMAL(5,2) AS churn_rate_pct,
       round((mills // nullif(paying, 0))::BIGINT * 0.001, 2)::DECIMAL(38,2) AS avg_ltv,
       round((10 * tenure // everyone) * 0.1)::BIGINT AS avg_tenure_days
FROM totals
