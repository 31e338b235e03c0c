SELECT p.service_id, service_name, service_type, monthly_price,
       count(subscription_id) AS subscriptions, count(DISTINCT customer_id) AS customers,
       count(churn_date) AS churned,
       coalesce(sum(monthly_charges) FILTER (churn_date IS NOT NULL), 0) AS lost_monthly_charges,
       round((100000 * count(churn_date) // nullif(count(subscription_id), 0)) * 0.001, 2)
         ::DECIMAL(5,2) AS churn_rate_pct,
       round(((sum(monthly_charges) * 1000)::BIGINT // count(subscription_id)) * 0.001, 2)
         ::DECIMAL(10,2) AS avg_monthly_charges
FROM services p FULL JOIN subscriptions s ON s.service_id = p.service_id
GROUP BY ALL
