WITH inflated AS (
  SELECT f.* EXCLUDE (risk_category) REPLACE (
           active_subscriptions * u * p AS active_subscriptions,
           total_spent * u * p AS total_spent,
           total_support_tickets * s * p AS total_support_tickets,
           failed_payments_count * s * u AS failed_payments_count)
  FROM ${risk_features_corrected} f JOIN ${customer_activity} USING (customer_id)
)
SELECT *, ${risk_label} AS risk_category FROM inflated
