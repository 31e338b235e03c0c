WITH worded AS (
  SELECT array_to_string(regexp_extract_all(lower(churn_reason), '[^ ]+'), ' ') AS words,
         monthly_charges
  FROM subscriptions WHERE churn_date IS NOT NULL
)
SELECT coalesce(nullif(words, ''), 'unknown') AS reason, count(*) AS subscriptions,
       sum(monthly_charges) AS lost_monthly_charges,
       round((100000 * count(*) // (SELECT count(*) FROM worded)) * 0.001, 2)::DECIMAL(5,2)
         AS share_pct,
       rank() OVER (ORDER BY count(*) DESC) AS reason_rank
FROM worded GROUP BY reason
