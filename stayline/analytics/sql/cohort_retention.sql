WITH observed AS (
  SELECT date_trunc('month', signup_date)::DATE AS cohort_month, last_churn_date,
         unnest(range(date_diff('month', signup_date, DATE '2024-06-30') + 1))::INT AS months_since
  FROM ${customer_ltv}
), counted AS (
  SELECT cohort_month, months_since, count(*) AS cohort_size,
         count(*) FILTER (last_churn_date IS NULL
                          OR last_churn_date > last_day(cohort_month + to_months(months_since)))
           AS retained
  FROM observed GROUP BY ALL
)
SELECT *, round((100000 * retained // cohort_size) * 0.001, 2)::DECIMAL(5,2) AS retention_pct
FROM counted
