WITH numbers AS (
  SELECT snapshot_date, COLUMNS('satisfaction|tickets|payments')::DOUBLE
  FROM ${risk_snapshot_backfill}
), cells AS (
  SELECT snapshot_date, feature, least(greatest(floor(value), 0), 10) AS level
  FROM numbers UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (snapshot_date))))
), shares AS (
  SELECT snapshot_date, feature, count(*) AS customers,
         (count(*) FILTER (level = step) + 0.5)::DOUBLE / (count(*) + 5.5) AS share,
         first(share) OVER (PARTITION BY feature, step ORDER BY snapshot_date) AS baseline
  FROM (SELECT *, unnest(range(11)) AS step FROM cells) GROUP BY snapshot_date, feature, step
)
SELECT snapshot_date, feature, customers,
       sum((share - baseline) * ln(share / baseline)) AS stability_index
FROM shares GROUP BY ALL
