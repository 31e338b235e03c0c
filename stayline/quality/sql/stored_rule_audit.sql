WITH tests(table_name, outcomes) AS (
  SELECT 'services', MAP {
    'required:service_id': service_id IS NULL,
    'unique:service_id':
      service_id IS NOT NULL AND row_number() OVER (PARTITION BY service_id) > 1,
    'required:service_name': service_name IS NULL,
    'required:monthly_price': monthly_price IS NULL,
    'width:service_name': length(service_name) > 100,
    'label:service_type': service_type NOT IN ('Internet', 'Phone', 'TV', 'Bundle')}
  FROM services
  UNION ALL SELECT 'customers', MAP {
    'required:customer_id': customer_id IS NULL,
    'unique:customer_id':
      customer_id IS NOT NULL AND row_number() OVER (PARTITION BY customer_id) > 1,
    'required:customer_name': customer_name IS NULL,
    'required:signup_date': signup_date IS NULL,
    'width:customer_name': length(customer_name) > 100,
    'width:email': length(email) > 100,
    'width:phone': length(phone) > 20,
    'width:city': length(city) > 50,
    'width:state': length(state) > 50,
    'width:country': length(country) > 50,
    'range:age': age < 18 OR age > 100,
    'label:gender': gender NOT IN ('Male', 'Female', 'Other'),
    'label:customer_segment': customer_segment NOT IN ('Premium', 'Standard', 'Basic'),
    'unique:email': email IS NOT NULL AND row_number() OVER (PARTITION BY email) > 1}
  FROM customers
  UNION ALL SELECT 'subscriptions', MAP {
    'required:subscription_id': subscription_id IS NULL,
    'unique:subscription_id':
      subscription_id IS NOT NULL AND row_number() OVER (PARTITION BY subscription_id) > 1,
    'required:start_date': start_date IS NULL,
    'required:monthly_charges': monthly_charges IS NULL,
    'width:churn_reason': length(churn_reason) > 200,
    'range:valid_dates': end_date < start_date,
    'label:payment_method':
      payment_method NOT IN ('Credit Card', 'Bank Transfer', 'Electronic Check', 'Mailed Check'),
    'foreign_key:customer_id': customer_id NOT IN (SELECT customer_id FROM customers),
    'foreign_key:service_id': service_id NOT IN (SELECT service_id FROM services)}
  FROM subscriptions
  UNION ALL SELECT 'usage_metrics', MAP {
    'required:metric_id': metric_id IS NULL,
    'unique:metric_id':
      metric_id IS NOT NULL AND row_number() OVER (PARTITION BY metric_id) > 1,
    'required:record_date': record_date IS NULL,
    'range:satisfaction_score': satisfaction_score < 1 OR satisfaction_score > 10,
    'foreign_key:customer_id': customer_id NOT IN (SELECT customer_id FROM customers),
    'unique:customer_date':
      customer_id IS NOT NULL AND row_number() OVER (PARTITION BY customer_id, record_date) > 1}
  FROM usage_metrics
  UNION ALL SELECT 'payments', MAP {
    'required:payment_id': payment_id IS NULL,
    'unique:payment_id':
      payment_id IS NOT NULL AND row_number() OVER (PARTITION BY payment_id) > 1,
    'required:payment_date': payment_date IS NULL,
    'required:amount': amount IS NULL,
    'label:payment_status': payment_status NOT IN ('Success', 'Failed', 'Pending', 'Refunded'),
    'foreign_key:customer_id': customer_id NOT IN (SELECT customer_id FROM customers)}
  FROM payments
)
SELECT table_name, key AS rule, count(*) FILTER (value) AS broken_count, count(*) AS row_count
FROM (SELECT table_name, unnest(map_entries(outcomes), recursive := true) FROM tests)
GROUP BY ALL
