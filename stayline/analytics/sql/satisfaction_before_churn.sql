WITH timed AS (
  SELECT u.*, (SELECT min(churn_date) FROM subscriptions s WHERE s.customer_id = u.customer_id)
              - record_date AS days_before
  FROM usage_metrics u SEMI JOIN customers USING (customer_id)
)
SELECT (days_before // 30)::INT AS periods_before, count(*) AS readings,
       count(DISTINCT customer_id) AS customers, avg(satisfaction_score) AS avg_satisfaction,
       avg(support_tickets) AS avg_support_tickets, avg(data_usage_gb)::DOUBLE AS avg_data_usage
FROM timed WHERE days_before IS NULL OR days_before >= 0
GROUP BY ALL
