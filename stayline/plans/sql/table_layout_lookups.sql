SELECT 'premium_customers' AS lookup, customer_id AS row_id, customer_id
FROM customers WHERE customer_segment = 'Premium'
UNION ALL SELECT 'inactive_subscriptions', subscription_id, customer_id
          FROM subscriptions WHERE NOT is_active
UNION ALL SELECT 'june_churn', subscription_id, customer_id
          FROM subscriptions WHERE last_day(churn_date) = DATE '2024-06-30'
UNION ALL SELECT 'recent_usage', metric_id, customer_id
          FROM usage_metrics WHERE record_date >= DATE '2024-03-30'
UNION ALL SELECT 'top_payer_payments', payment_id, customer_id FROM payments WHERE customer_id = (
  SELECT customer_id FROM payments WHERE customer_id IS NOT NULL
  GROUP BY customer_id ORDER BY count(*) DESC, customer_id LIMIT 1)
