WITH measured AS (
  SELECT as_of, c.customer_id, count(record_date) AS recent_readings,
         ifnull(avg(satisfaction_score), 7) AS avg_satisfaction,
         ifnull(sum(support_tickets), 0)::BIGINT AS total_support_tickets,
         (SELECT count(*) FROM payments p
          WHERE p.customer_id = c.customer_id AND payment_status = 'Failed') AS failed_payments_count
  FROM unnest([DATE '2024-06-30', DATE '2024-07-31', DATE '2024-08-31']) days(as_of)
  CROSS JOIN customers c
  LEFT JOIN usage_metrics u
    ON u.customer_id = c.customer_id AND record_date >= as_of - INTERVAL 3 MONTH
  GROUP BY as_of, c.customer_id
)
SELECT *, ${risk_label} AS risk_category FROM measured
