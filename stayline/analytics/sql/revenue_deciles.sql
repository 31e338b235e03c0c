WITH placed AS (
  SELECT coalesce(total_revenue, 0) AS revenue, last_churn_date, count(*) OVER () AS everyone,
         row_number() OVER (ORDER BY coalesce(total_revenue, 0) DESC, customer_id) AS place
  FROM ${customer_ltv}
), tiers AS (
  SELECT (10 * (place - 1) // everyone + 1)::INT AS decile, count(*) AS customers,
         count(last_churn_date) AS churned_customers, min(revenue) AS min_revenue,
         max(revenue) AS max_revenue, sum(revenue) AS total_revenue
  FROM placed GROUP BY ALL
)
SELECT *, (sum(total_revenue) OVER (ORDER BY decile))::DOUBLE
          / nullif(sum(total_revenue) OVER (), 0)::DOUBLE AS cumulative_share
FROM tiers
