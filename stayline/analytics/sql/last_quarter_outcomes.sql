SELECT snapshot.*, churned
FROM ${risk_snapshot_backfill} snapshot JOIN (
  SELECT customer_id,
         count(*) FILTER (churn_date BETWEEN DATE '2024-04-01' AND DATE '2024-06-30') > 0 AS churned
  FROM subscriptions GROUP BY customer_id
  HAVING count(*) FILTER (start_date <= DATE '2024-03-31') > 0
     AND count(*) FILTER (churn_date <= DATE '2024-03-31') = 0
) USING (customer_id)
WHERE snapshot_date = DATE '2024-03-31'
