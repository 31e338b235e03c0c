WITH states AS (
  SELECT subscription_id, NULL::TIMESTAMP AS valid_from, service_id, monthly_charges, is_active,
         churn_date, churn_reason
  FROM subscriptions
  UNION ALL
  SELECT subscription_id, changed_at, service_id, monthly_charges, is_active, churn_date, churn_reason
  FROM subscription_changes SEMI JOIN subscriptions USING (subscription_id)
  QUALIFY row_number() OVER (PARTITION BY subscription_id, changed_at ORDER BY change_id DESC) = 1
), altered AS (
  SELECT *, (service_id, monthly_charges, is_active, churn_date, churn_reason) AS state FROM states
  QUALIFY state IS DISTINCT FROM
          lag(state) OVER (PARTITION BY subscription_id ORDER BY valid_from NULLS FIRST)
)
SELECT subscription_id, (row_number() OVER life)::INT AS version, valid_from,
       lead(valid_from) OVER life AS valid_to, service_id, monthly_charges, is_active, churn_date,
       churn_reason
FROM altered WINDOW life AS (PARTITION BY subscription_id ORDER BY valid_from NULLS FIRST)
