SELECT 'customer_intake' AS table_name, 'age' AS rule, intake_id AS row_key
FROM customer_intake WHERE NOT regexp_full_match(age, '0*(1[89]|[2-9][0-9]|100)')
UNION SELECT 'customer_intake', 'signup_date', intake_id FROM customer_intake
      WHERE length(signup_date) <> 10
         OR try_cast(signup_date AS DATE)::TEXT IS DISTINCT FROM signup_date
UNION SELECT 'usage_intake', 'satisfaction_score', intake_id
      FROM usage_intake WHERE satisfaction_score < 1 OR satisfaction_score > 10
UNION SELECT 'subscription_intake', 'valid_dates', intake_id
      FROM subscription_intake WHERE end_date < start_date
