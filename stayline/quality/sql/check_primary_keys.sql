WITH ids(table_name, key_column, keys) AS (
  SELECT 'services', 'service_id', list(service_id) FROM services
  UNION ALL SELECT 'customers', 'customer_id', list(customer_id) FROM customers
  UNION ALL SELECT 'subscriptions', 'subscription_id', list(subscription_id) FROM subscriptions
  UNION ALL SELECT 'usage_metrics', 'metric_id', list(metric_id) FROM usage_metrics
  UNION ALL SELECT 'payments', 'payment_id', list(payment_id) FROM payments
  UNION ALL SELECT 'subscription_changes', 'change_id', list(change_id) FROM subscription_changes
  UNION ALL SELECT 'retention_offers', 'offer_id', list(offer_id) FROM retention_offers
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY table_name, key) AS occurrence
  FROM (SELECT table_name, unnest(keys) AS key FROM ids)
)
SELECT table_name, key_column, count(occurrence) AS row_count,
       count(occurrence) - count(key) AS null_keys, count(DISTINCT key) AS distinct_keys,
       count(key) FILTER (occurrence = 2) AS repeated_keys,
       count(key) FILTER (occurrence > 1) AS surplus_rows, row_count = distinct_keys AS is_valid
FROM ids LEFT JOIN numbered USING (table_name) GROUP BY table_name, key_column
