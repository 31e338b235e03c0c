SELECT 'customer_intake' AS table_name, 'customer_name' AS rule, intake_id AS row_key
FROM customer_intake WHERE customer_name IS NULL
UNION SELECT 'customer_intake', 'signup_date', intake_id FROM customer_intake WHERE signup_date IS NULL
UNION SELECT 'subscription_intake', 'start_date', intake_id
      FROM subscription_intake WHERE start_date IS NULL
UNION SELECT 'subscription_intake', 'monthly_charges', intake_id
      FROM subscription_intake WHERE monthly_charges IS NULL
UNION SELECT 'usage_intake', 'record_date', intake_id FROM usage_intake WHERE record_date IS NULL
UNION SELECT 'payment_intake', 'payment_date', intake_id FROM payment_intake WHERE payment_date IS NULL
UNION SELECT 'payment_intake', 'amount', intake_id FROM payment_intake WHERE amount IS NULL
