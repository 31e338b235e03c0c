WITH sound AS (
  SELECT date_trunc('month', start_date) AS began, date_trunc('month', churn_date) AS ended
  FROM subscriptions WHERE churn_date IS NULL OR churn_date >= start_date
), months AS (
  SELECT unnest(generate_series(min(began), DATE '2024-06-01', INTERVAL 1 MONTH))::DATE AS month
  FROM sound
), counted AS (
  SELECT month,
    (SELECT count(*) FROM sound WHERE began < month AND (ended IS NULL OR ended >= month)) AS opening,
    (SELECT count(*) FROM sound WHERE began = month) AS started,
    (SELECT count(*) FROM sound WHERE ended = month) AS churned,
    (SELECT count(*) FROM sound WHERE began < month AND ended = month) AS of_opening
  FROM months
)
SELECT month, opening, started, churned, opening + started - churned AS closing,
       round((100000 * of_opening // nullif(opening, 0)) * 0.001, 2)::DECIMAL(5,2) AS churn_rate_pct
FROM counted
