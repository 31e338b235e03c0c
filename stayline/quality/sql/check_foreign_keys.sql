WITH to_customers(table_name, row_key, id) AS (
  SELECT 'subscriptions', subscription_id, customer_id FROM subscriptions
  UNION SELECT 'usage_metrics', metric_id, customer_id FROM usage_metrics
  UNION SELECT 'payments', payment_id, customer_id FROM payments
  UNION SELECT 'subscription_intake', intake_id, customer_id FROM subscription_intake
  UNION SELECT 'usage_intake', intake_id, customer_id FROM usage_intake
  UNION SELECT 'payment_intake', intake_id, customer_id FROM payment_intake
), to_services(table_name, row_key, id) AS (
  SELECT 'subscriptions', subscription_id, service_id FROM subscriptions
  UNION SELECT 'subscription_intake', intake_id, service_id FROM subscription_intake
  UNION SELECT 'subscription_changes', change_id, service_id FROM subscription_changes
), unmatched AS (
  SELECT table_name, 'customer_id' AS rule, row_key, id AS missing_id
  FROM to_customers ANTI JOIN customers ON id = customer_id
  UNION SELECT table_name, 'service_id', row_key, id FROM to_services ANTI JOIN services ON id = service_id
  UNION SELECT 'subscription_changes', 'subscription_id', change_id, subscription_id
        FROM subscription_changes ANTI JOIN subscriptions USING (subscription_id)
)
SELECT * FROM unmatched WHERE missing_id IS NOT NULL
