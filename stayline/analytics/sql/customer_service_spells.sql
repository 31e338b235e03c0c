-- Walks day by day: within a spell, a day less its rank is constant.
WITH covered AS (
  SELECT customer_id, start_date,
         start_date + unnest(range(least(churn_date, DATE '2024-06-30') - start_date + 1))::INT AS day
  FROM subscriptions WHERE customer_id IS NOT NULL
), days AS (
  SELECT customer_id, day, count(*) FILTER (day = start_date) AS starts,
         day - (row_number() OVER (PARTITION BY customer_id ORDER BY day))::INT AS spell
  FROM covered GROUP BY customer_id, day
)
SELECT customer_id, min(day) AS spell_start, max(day) AS spell_end,
       sum(starts)::BIGINT AS subscriptions,
       (spell - lag(spell) OVER (PARTITION BY customer_id ORDER BY spell))::INT AS days_away
FROM days GROUP BY customer_id, spell
