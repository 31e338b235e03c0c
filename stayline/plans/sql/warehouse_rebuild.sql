-- The inner WITH hides the stored tables, so that the views are defined on the kept rows.
WITH kept_services AS (
  FROM services
  WHERE length(service_name) <= 100
    AND (service_type IN ('Internet', 'Phone', 'TV', 'Bundle')) IS NOT FALSE
), kept_customers AS (
  FROM customers
  WHERE (greatest(length(customer_name), length(email)) <= 100 AND length(phone) <= 20
         AND greatest(length(city), length(state), length(country)) <= 50
         AND age BETWEEN 18 AND 100 AND gender IN ('Male', 'Female', 'Other')
         AND customer_segment IN ('Premium', 'Standard', 'Basic')) IS NOT FALSE
  QUALIFY email IS NULL OR customer_id = min(customer_id) OVER (PARTITION BY email)
), kept_subscriptions AS (
  SELECT s.* REPLACE (fresh.total_charges AS total_charges)
  FROM subscriptions s JOIN ${total_charges_update} fresh USING (subscription_id)
  WHERE (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM kept_customers))
    AND (service_id IS NULL OR service_id IN (SELECT service_id FROM kept_services))
    AND (start_date <= end_date AND length(churn_reason) <= 200
         AND payment_method IN ('Credit Card', 'Bank Transfer', 'Electronic Check', 'Mailed Check')
        ) IS NOT FALSE
), kept_usage AS (
  FROM usage_metrics
  WHERE (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM kept_customers))
    AND ifnull(satisfaction_score, 1) BETWEEN 1 AND 10
  QUALIFY customer_id IS NULL
       OR metric_id = min(metric_id) OVER (PARTITION BY customer_id, record_date)
), kept_payments AS (
  FROM payments
  WHERE (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM kept_customers))
    AND (payment_status IN ('Success', 'Failed', 'Pending', 'Refunded')) IS NOT FALSE
), inputs(object_name, given) AS (
  FROM ${table_counts} UNION ALL SELECT 'services', count(*) FROM services
), built(object_name, record_count, total) AS (
  WITH customers AS (FROM kept_customers), subscriptions AS (FROM kept_subscriptions),
       usage_metrics AS (FROM kept_usage), payments AS (FROM kept_payments)
  SELECT 'services', count(*), sum(monthly_price) FROM kept_services
  UNION ALL SELECT 'customers', count(*), sum(age::DECIMAL(20,2)) FROM customers
  UNION ALL SELECT 'subscriptions', count(*), sum(total_charges) FROM subscriptions
  UNION ALL SELECT 'usage_metrics', count(*), sum(data_usage_gb) FROM usage_metrics
  UNION ALL SELECT 'payments', count(*), sum(amount) FROM payments
  UNION ALL SELECT 'customer_ltv', count(*), sum(total_revenue) FROM ${customer_ltv}
  UNION ALL SELECT 'churn_analysis', count(*), sum(churned_customers::DECIMAL(22,2))
            FROM ${churn_analysis}
  UNION ALL SELECT 'customer_risk_features', count(*), sum(failed_payments_count::DECIMAL(22,2))
            FROM ${risk_features}
)
SELECT object_name, record_count, ifnull(given - record_count, 0) AS rejected_count,
       ifnull(total, 0) AS control_total
FROM built LEFT JOIN inputs USING (object_name)
