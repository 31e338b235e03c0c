WITH periods AS (
  SELECT DISTINCT customer_id, start_date, coalesce(churn_date, DATE 'infinity') AS stop
  FROM subscriptions WHERE churn_date IS NULL OR churn_date >= start_date
), days AS (
  SELECT customer_id, payment_date, count(start_date) AS held,
         count(*) FILTER (start_date > payment_date) AS later,
         count(*) FILTER (stop < payment_date) AS earlier
  FROM (SELECT DISTINCT customer_id, payment_date FROM payments) LEFT JOIN periods USING (customer_id)
  GROUP BY ALL
)
SELECT payment_id, p.customer_id, p.payment_date, amount,
       CASE WHEN p.customer_id IS NULL THEN 'no_customer' WHEN held = 0 THEN 'no_contract'
            WHEN held = later THEN 'before_start' WHEN held = earlier THEN 'after_churn'
            ELSE 'between_contracts' END AS finding
FROM payments p JOIN days d
  ON d.customer_id IS NOT DISTINCT FROM p.customer_id AND d.payment_date = p.payment_date
WHERE held = later + earlier
