WITH lines AS (
  SELECT 'bill' AS kind, subscription_id AS source_id, customer_id, billing_date AS line_date, amount
  FROM ${billing_schedule}
  UNION ALL BY NAME
  SELECT 'payment' AS kind, payment_id AS source_id, customer_id, payment_date AS line_date, amount,
         payment_status
  FROM payments
  UNION ALL BY NAME
  SELECT 'reading' AS kind, metric_id AS source_id, customer_id, record_date AS line_date,
         data_usage_gb
  FROM usage_metrics
)
SELECT kind, source_id, customer_id, row_number() OVER so_far AS line_number, line_date, amount,
       payment_status, data_usage_gb,
       sum(CASE WHEN kind = 'bill' THEN amount WHEN payment_status = 'Success' THEN -amount ELSE 0 END)
         OVER so_far AS month_balance
FROM lines SEMI JOIN customers USING (customer_id)
WHERE last_day(line_date) = DATE '2024-06-30'
WINDOW so_far AS (PARTITION BY customer_id ORDER BY line_date, kind, source_id)
