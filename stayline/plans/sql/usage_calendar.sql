WITH spans AS (
  SELECT *, greatest(start_date, DATE '2023-06-30') AS opens,
         least(churn_date, DATE '2024-06-30') AS closes
  FROM subscriptions JOIN services USING (service_id) SEMI JOIN customers USING (customer_id)
), due AS (
  SELECT *, unnest(generate_series(opens, closes, to_months(1)))::DATE AS record_date FROM spans
)
SELECT customer_id, record_date, subscription_id,
       ifnull(service_type IN ('Internet', 'Bundle'), false) AS data_plan,
       ifnull(record_date + 30 > churn_date, false) AS near_churn
FROM due QUALIFY subscription_id = min(subscription_id) OVER (PARTITION BY customer_id, record_date)
