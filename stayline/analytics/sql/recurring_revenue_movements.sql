WITH owned AS (
  SELECT * FROM subscriptions WHERE customer_id IS NOT NULL
), months AS (
  SELECT unnest(generate_series(
           date_trunc('month', min(start_date)), DATE '2024-06-01', INTERVAL 1 MONTH))::DATE AS month
  FROM owned
), levels AS (
  SELECT month, customer_id,
         sum(if(start_date < month AND ifnull(churn_date >= month, true), monthly_charges, 0)) AS was,
         sum(if(ifnull(churn_date > last_day(month), true), monthly_charges, 0)) AS became
  FROM months JOIN owned ON start_date <= last_day(month) GROUP BY ALL
)
SELECT month, sum(was) AS opening,
       sum(if(was = 0, became, 0)) AS gained,
       sum(if(was <> 0 AND became <> 0 AND became > was, became - was, 0)) AS expansion,
       sum(if(was <> 0 AND became <> 0 AND became < was, became - was, 0)) AS contraction,
       sum(if(became = 0, -was, 0)) AS lost, sum(became) AS closing
FROM levels GROUP BY month
