SELECT CASE WHEN grouping(customer_segment) = 1 THEN 'total'
            WHEN grouping(risk_category) = 1 THEN 'segment' ELSE 'detail' END AS level,
       customer_segment, risk_category, count(*) AS customers,
       count(*) FILTER (has_churned = 1) AS churned_customers,
       round((100000 * churned_customers // nullif(count(*), 0)) * 0.001, 2)::DECIMAL(5,2)
         AS churn_rate_pct,
       ifnull(sum(total_spent), 0) AS total_spent
FROM ${risk_features_corrected} GROUP BY ROLLUP (customer_segment, risk_category)
