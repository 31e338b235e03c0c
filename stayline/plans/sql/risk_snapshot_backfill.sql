WITH days AS (
  SELECT last_day(DATE '2023-07-01' + to_months(n::INT)) AS snapshot_date,
         (snapshot_date - to_months(3))::DATE AS looks_back_to
  FROM range(12) AS months(n)
), readings AS (
  SELECT snapshot_date, customer_id, avg(satisfaction_score) AS score, sum(support_tickets) AS tickets
  FROM days JOIN usage_metrics ON record_date BETWEEN looks_back_to AND snapshot_date GROUP BY ALL
), arrears AS (
  SELECT snapshot_date, customer_id, count(*) AS failures
  FROM days JOIN payments ON payment_date <= snapshot_date WHERE payment_status = 'Failed' GROUP BY ALL
), leavers AS (
  SELECT DISTINCT snapshot_date, customer_id, 1 AS gone
  FROM days JOIN subscriptions ON churn_date <= snapshot_date
), measured AS (
  SELECT snapshot_date, customer_id, ifnull(score, 7) AS avg_satisfaction,
         ifnull(tickets, 0)::BIGINT AS total_support_tickets,
         ifnull(failures, 0) AS failed_payments_count, ifnull(gone, 0) AS has_churned
  FROM days JOIN customers ON signup_date <= snapshot_date
       LEFT JOIN readings USING (snapshot_date, customer_id)
       LEFT JOIN arrears USING (snapshot_date, customer_id)
       LEFT JOIN leavers USING (snapshot_date, customer_id)
)
SELECT *, ${risk_label} AS risk_category FROM measured
