WITH held AS (
  SELECT customer_id, count(*) AS contracts, sum(total_charges) AS revenue,
         (sum(monthly_charges) * 100)::DOUBLE / (count(*) * 100) AS mean_charge,
         max(churn_date) AS left_on
  FROM subscriptions GROUP BY customer_id
)
SELECT customer_id, customer_name, customer_segment, signup_date,
       coalesce(contracts, 0) AS total_subscriptions, revenue AS total_revenue,
       mean_charge AS avg_monthly_charges, left_on AS last_churn_date,
       if(left_on IS NOT NULL, 'Churned', 'Active') AS current_status,
       (coalesce(left_on, DATE '2024-06-30') - signup_date)::INT AS customer_tenure_days
FROM customers LEFT JOIN held USING (customer_id)
