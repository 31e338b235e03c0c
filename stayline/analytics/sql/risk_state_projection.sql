WITH RECURSIVE states(state) AS (
  VALUES ('Low Risk'), ('Medium Risk'), ('High Risk'), ('Churned')
), seen AS MATERIALIZED (
  SELECT customer_id, snapshot_date, if(has_churned = 1, 'Churned', risk_category) AS state
  FROM ${risk_snapshot_backfill}
), moves AS (
  SELECT a.state, b.state AS target, count(*) / sum(count(*)) OVER (PARTITION BY a.state) AS chance
  FROM seen a JOIN seen b
    ON b.customer_id = a.customer_id AND b.snapshot_date = last_day(a.snapshot_date + 1)
  GROUP BY a.state, b.state
), chances AS MATERIALIZED (
  SELECT state, ifnull(target, state) AS target, ifnull(chance, 1) AS chance
  FROM states LEFT JOIN moves USING (state)
), projected(months_ahead, state, expected_customers) AS (
  SELECT 0, state, count(*) FILTER (snapshot_date = DATE '2024-06-30')::DOUBLE
  FROM states LEFT JOIN seen USING (state) GROUP BY state
  UNION ALL
  SELECT months_ahead + 1, target, sum(expected_customers * chance)
  FROM projected JOIN chances USING (state) WHERE months_ahead < 12 GROUP BY ALL
)
SELECT * FROM projected
