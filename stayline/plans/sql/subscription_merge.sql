WITH winners AS (
  FROM subscription_changes
  QUALIFY row_number() OVER (PARTITION BY subscription_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT subscription_id, customer_id, start_date, w.service_id, w.monthly_charges, w.is_active,
       w.churn_date, w.churn_reason, change_id AS last_change_id
FROM subscriptions JOIN winners w USING (subscription_id)
UNION ALL
SELECT subscription_id, customer_id, start_date, service_id, monthly_charges, is_active,
       churn_date, churn_reason, NULL
FROM subscriptions ANTI JOIN winners USING (subscription_id)
