WITH tested AS (
  SELECT subscription_id, customer_id,
         is_active AND churn_date <= DATE '2024-06-30' AS active_after_churn,
         NOT is_active AND (churn_date IS NULL OR churn_date > DATE '2024-06-30')
           AS inactive_without_churn,
         churn_reason IS NOT NULL AND churn_date IS NULL AS reason_without_churn,
         churn_reason IS NULL AND churn_date IS NOT NULL AS churn_without_reason,
         churn_date < start_date AS churn_before_start
  FROM subscriptions
)
SELECT subscription_id, "conflict", customer_id
FROM tested UNPIVOT (shown FOR "conflict" IN (COLUMNS('churn'))) WHERE shown
