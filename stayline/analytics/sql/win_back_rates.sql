WITH spells AS MATERIALIZED ${customer_service_spells}, departures AS (
  SELECT date_trunc('month', spell_end)::DATE AS month,
         (SELECT min(b.spell_start) FROM spells b
          WHERE b.customer_id = a.customer_id AND b.spell_start > a.spell_end) - spell_end - 1 AS away
  FROM spells a WHERE spell_end < DATE '2024-06-30'
)
SELECT month, count(*) AS departures, count(away) AS returns,
       count(*) FILTER (away <= 90) AS quick_returns,
       round((100000 * count(away) // count(*)) * 0.001, 2)::DECIMAL(5,2) AS win_back_pct,
       avg(away) AS avg_days_away
FROM departures GROUP BY month
