WITH feeds(table_name, delivered) AS (VALUES
  ('customers', (SELECT count(*) FROM customer_intake)),
  ('subscriptions', (SELECT count(*) FROM subscription_intake)),
  ('usage_metrics', (SELECT count(*) FROM usage_intake)),
  ('payments', (SELECT count(*) FROM payment_intake))
), outcomes(table_name, outcome) AS (
  SELECT 'customers', outcome FROM ${customer_load}
  UNION ALL SELECT 'subscriptions', outcome FROM ${subscription_load}
  UNION ALL SELECT 'usage_metrics', outcome FROM ${usage_load}
  UNION ALL SELECT 'payments', outcome FROM ${payment_load}
)
SELECT table_name, record_count AS rows_before, delivered, delivered - count(outcome) AS redelivered,
       count(*) FILTER (outcome = 'rejected') AS rejected,
       count(*) FILTER (outcome = 'skipped') AS skipped,
       count(*) FILTER (outcome = 'inserted') AS inserted, record_count + inserted AS rows_after
FROM ${table_counts} JOIN feeds USING (table_name) LEFT JOIN outcomes USING (table_name)
GROUP BY table_name, record_count, delivered
