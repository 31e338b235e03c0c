WITH measured AS (
  SELECT customer_id, age, customer_segment, gender,
         (DATE '2024-06-30' - signup_date)::INT AS account_age_days,
         ifnull(len(charges), 0) AS num_subscriptions,
         ifnull(list_sum(active), 0)::BIGINT AS active_subscriptions,
         ifnull((list_sum(charges) * 100)::DOUBLE / (s * 100), 0) AS avg_monthly_charges,
         ifnull(list_sum(totals), 0) AS total_spent,
         (list_max(churns) IS NOT NULL)::INT AS has_churned,
         ifnull((list_sum(volumes) * 100)::DOUBLE / (list_count(volumes) * 100), 0) AS avg_data_usage,
         ifnull(list_sum(calls)::DOUBLE / list_count(calls), 0) AS avg_call_minutes,
         ifnull(list_sum(tickets), 0)::BIGINT AS total_support_tickets,
         ifnull(list_sum(scores)::DOUBLE / list_count(scores), 7) AS avg_satisfaction,
         ifnull(list_sum(failed), 0)::BIGINT AS failed_payments_count,
         ifnull((list_sum(fees) * 100)::DOUBLE / (list_count(fees) * 100), 0) AS avg_late_fees,
         ifnull(list_bool_or(paperless), false) AS has_paperless_billing
  FROM ${customer_activity}
)
SELECT *, ${risk_label} AS risk_category FROM measured
