-- DuckDB sorts NaN above every number, so the upper bounds catch it too.
SELECT 'customer_intake' AS table_name, rule, intake_id AS row_key
FROM customer_intake UNPIVOT (text FOR rule IN (customer_name, email, phone, city, state))
WHERE length(text) > CASE WHEN rule = 'phone' THEN 20 WHEN rule IN ('city', 'state') THEN 50 ELSE 100 END
UNION SELECT 'subscription_intake', 'churn_reason', intake_id
      FROM subscription_intake WHERE length(churn_reason) > 200
UNION SELECT 'subscription_intake', 'monthly_charges', intake_id
      FROM subscription_intake WHERE abs(monthly_charges) >= 99999999.995
UNION SELECT 'usage_intake', 'data_usage_gb', intake_id
      FROM usage_intake WHERE abs(data_usage_gb) >= '99999999.995'::DOUBLE
UNION SELECT 'usage_intake', 'call_minutes', intake_id
      FROM usage_intake WHERE call_minutes + 0.5 >= 2147483648 OR call_minutes + 0.5 < -2147483648
UNION SELECT 'payment_intake', rule, intake_id
      FROM payment_intake UNPIVOT (money FOR rule IN (amount, late_fee))
      WHERE abs(money) >= 99999999.995
