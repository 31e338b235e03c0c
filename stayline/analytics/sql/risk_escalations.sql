WITH snapshots AS MATERIALIZED ${risk_snapshot_backfill}, subscribers AS (
  SELECT customer_id FROM subscriptions GROUP BY customer_id
  HAVING min(start_date) <= DATE '2024-05-31'
     AND count(*) FILTER (churn_date <= DATE '2024-06-30') = 0
)
SELECT customer_id, b.risk_category, b.avg_satisfaction, b.total_support_tickets,
       b.failed_payments_count, a.risk_category AS previous_risk_category,
       a.avg_satisfaction AS previous_avg_satisfaction,
       a.total_support_tickets AS previous_total_support_tickets,
       a.failed_payments_count AS previous_failed_payments_count
FROM subscribers JOIN snapshots a USING (customer_id) JOIN snapshots b USING (customer_id)
WHERE a.snapshot_date = DATE '2024-05-31' AND b.snapshot_date = DATE '2024-06-30'
  AND a.risk_category <> b.risk_category
  AND (a.risk_category = 'Low Risk' OR b.risk_category = 'High Risk')
