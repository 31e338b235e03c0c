WITH previous AS MATERIALIZED (
  SELECT customer_id, current_status AS previous_status, risk_category AS previous_category
  FROM ${customer_ltv} l JOIN ${risk_features_corrected} r USING (customer_id)
), all_customers AS MATERIALIZED (
  FROM customers UNION ALL BY NAME FROM ${customer_load} WHERE outcome = 'inserted'
), all_contracts AS MATERIALIZED (
  FROM ${subscription_merge} UNION ALL BY NAME
  SELECT DISTINCT loaded.*, churn_date
  FROM ${subscription_load} loaded JOIN subscription_intake USING (intake_id)
  WHERE outcome = 'inserted'
), all_readings AS MATERIALIZED (
  FROM usage_metrics UNION ALL BY NAME FROM ${usage_load} WHERE outcome = 'inserted'
), all_payments AS MATERIALIZED (
  FROM payments UNION ALL BY NAME FROM ${payment_load} WHERE outcome = 'inserted'
)
-- Within the subquery, the names of the tables stand for the tables after the run.
FROM (
  WITH customers AS (FROM all_customers), usage_metrics AS (FROM all_readings),
  payments AS (FROM all_payments), subscriptions AS (
    SELECT * REPLACE (try_cast(monthly_charges * greatest(month(age(
             greatest(coalesce(churn_date, DATE '2024-06-30'), start_date), start_date)), 1)
             AS DECIMAL(10,2)) AS total_charges), false AS paperless_billing
    FROM all_contracts
  )
  SELECT customer_id, total_subscriptions, total_revenue, current_status, avg_satisfaction,
         total_support_tickets, failed_payments_count, risk_category
  FROM ${customer_ltv} l JOIN ${risk_features_corrected} r USING (customer_id)
) LEFT JOIN previous USING (customer_id)
