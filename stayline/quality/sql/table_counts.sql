SELECT * FROM (VALUES
  ('customers', (SELECT count(customer_id) FROM customers)),
  ('subscriptions', (SELECT count(subscription_id) FROM subscriptions)),
  ('usage_metrics', (SELECT count(metric_id) FROM usage_metrics)),
  ('payments', (SELECT count(payment_id) FROM payments))
) AS sizes(table_name, record_count)
