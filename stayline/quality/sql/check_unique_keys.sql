WITH delivered(table_name, row_key) AS (
  SELECT 'customer_intake', intake_id FROM customer_intake
  UNION ALL SELECT 'subscription_intake', intake_id FROM subscription_intake
  UNION ALL SELECT 'usage_intake', intake_id FROM usage_intake
  UNION ALL SELECT 'payment_intake', intake_id FROM payment_intake
), counted AS (
  SELECT table_name, 'intake_id' AS rule, row_key, count(*) AS occurrences FROM delivered GROUP BY ALL
  UNION
  SELECT 'customer_intake', 'email', intake_id,
         (SELECT count(DISTINCT intake_id) FROM customer_intake o WHERE o.email = f.email)
         + (SELECT count(*) FROM customers o WHERE o.email = f.email)
  FROM customer_intake f
  UNION
  SELECT 'usage_intake', 'customer_date', intake_id,
         (SELECT count(DISTINCT intake_id) FROM usage_intake o
          WHERE o.customer_id = f.customer_id AND o.record_date::DATE = f.record_date::DATE)
         + (SELECT count(*) FROM usage_metrics o
            WHERE o.customer_id = f.customer_id AND o.record_date = f.record_date::DATE)
  FROM usage_intake f
)
SELECT * FROM counted WHERE occurrences > 1
