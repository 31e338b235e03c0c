SELECT 'services' AS table_name, 'service_type' AS rule, service_id AS row_key,
       service_type AS bad_value
FROM services WHERE service_type NOT IN ('Internet', 'Phone', 'TV', 'Bundle')
UNION SELECT 'customer_intake', 'gender', intake_id, gender
      FROM customer_intake WHERE gender NOT IN ('Male', 'Female', 'Other')
UNION SELECT 'customer_intake', 'customer_segment', intake_id, customer_segment
      FROM customer_intake WHERE customer_segment NOT IN ('Premium', 'Standard', 'Basic')
UNION SELECT 'subscription_intake', 'payment_method', intake_id, payment_method
      FROM subscription_intake
      WHERE payment_method NOT IN ('Credit Card', 'Bank Transfer', 'Electronic Check', 'Mailed Check')
UNION SELECT 'payment_intake', 'payment_status', intake_id, payment_status
      FROM payment_intake WHERE payment_status NOT IN ('Success', 'Failed', 'Pending', 'Refunded')
