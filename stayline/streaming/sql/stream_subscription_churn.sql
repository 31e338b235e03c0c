SELECT customer_segment, count(DISTINCT customer_id) AS total_customers,
       count(DISTINCT customer_id) FILTER (churn_date IS NOT NULL) AS churned_customers,
       round((100000 * churned_customers // total_customers) * 0.001, 2)::DECIMAL(5,2)
         AS churn_rate_pct,
       ifnull(sum(monthly_charges) FILTER (churn_date IS NULL), 0) AS open_monthly_charges
FROM customers LEFT JOIN ${subscription_merge} USING (customer_id)
GROUP BY customer_segment
