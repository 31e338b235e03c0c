WITH monthly AS (
  SELECT customer_id, date_trunc('month', record_date)::DATE AS month, sum(data_usage_gb) AS gb
  FROM usage_metrics WHERE data_usage_gb IS NOT NULL GROUP BY ALL
)
SELECT m.customer_id, m.month, m.gb AS month_gb, count(*)::INT AS baseline_months,
       avg(b.gb)::DOUBLE AS baseline_gb
FROM monthly m JOIN monthly b
  ON b.customer_id = m.customer_id AND date_diff('month', b.month, m.month) BETWEEN 1 AND 3
GROUP BY m.customer_id, m.month, m.gb
HAVING count(*) >= 2 AND sum(b.gb) > 0 AND 2 * count(*) * m.gb < sum(b.gb)
