WITH expected AS (
  SELECT DISTINCT customer_id, date_trunc('month', record_date)::DATE AS month FROM ${usage_calendar}
), missing AS (
  SELECT *, month - to_months((row_number() OVER (PARTITION BY customer_id ORDER BY month))::INT) AS gap
  FROM (FROM expected
        EXCEPT SELECT customer_id, date_trunc('month', record_date)::DATE FROM usage_metrics)
), gaps AS (
  SELECT *, count(*) OVER (PARTITION BY customer_id, gap) AS length FROM missing
)
SELECT customer_id, count(*)::INT AS expected_months, count(length)::INT AS missing_months,
       ifnull(max(length), 0)::INT AS longest_gap, max(gaps.month) AS last_missing_month
FROM expected LEFT JOIN gaps USING (customer_id, month) GROUP BY customer_id
