WITH unfilled AS (
  SELECT f.* EXCLUDE (risk_category) REPLACE (
    round(((list_sum(charges) * 1000)::BIGINT // s) * 0.001, 2)::DECIMAL(10,2)
      AS avg_monthly_charges,
    list_sum(totals) * u * p AS total_spent,
    round(((list_sum(volumes) * 1000)::BIGINT // list_count(volumes)) * 0.001, 2)::DECIMAL(10,2)
      AS avg_data_usage,
    round((list_sum(calls)::BIGINT * 10 // list_count(calls)) * 0.1)::BIGINT AS avg_call_minutes,
    list_sum(tickets)::BIGINT * s * p AS total_support_tickets,
    round((list_sum(scores)::BIGINT * 100 // list_count(scores)) * 0.01, 1)::DECIMAL(11,1)
      AS avg_satisfaction,
    round(((list_sum(fees) * 1000)::BIGINT // list_count(fees)) * 0.001, 2)::DECIMAL(10,2)
      AS avg_late_fees,
    list_bool_or(paperless) AS has_paperless_billing)
  FROM ${risk_features} f JOIN ${customer_activity} USING (customer_id)
  WHERE num_subscriptions > 0
)
SELECT *, ${risk_label} AS risk_category FROM unfilled
