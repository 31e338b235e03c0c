WITH readings AS (
  SELECT DISTINCT * REPLACE (record_date::DATE AS record_date), intake_id IN (
    SELECT row_key FROM ${rejected_feed_rows} WHERE table_name = 'usage_intake') AS bad
  FROM usage_intake
), added AS (
  SELECT intake_id,
         (SELECT ifnull(max(metric_id), 0) FROM usage_metrics)
           + row_number() OVER (ORDER BY intake_id) AS metric_id,
         customer_id, record_date, data_usage_gb::TEXT::DECIMAL(10,2) AS data_usage_gb,
         round_even(call_minutes, 0)::INT AS call_minutes, support_tickets, website_visits,
         0 AS app_logins, satisfaction_score
  FROM readings r
  WHERE NOT bad
    AND NOT EXISTS (FROM usage_metrics o
                    WHERE o.customer_id = r.customer_id AND o.record_date = r.record_date)
    AND NOT EXISTS (FROM readings o
                    WHERE o.customer_id = r.customer_id AND o.record_date = r.record_date
                      AND NOT o.bad AND o.intake_id < r.intake_id)
)
SELECT intake_id,
       CASE WHEN bad THEN 'rejected' WHEN metric_id IS NULL THEN 'skipped' ELSE 'inserted' END
         AS outcome,
       added.* EXCLUDE (intake_id)
FROM readings LEFT JOIN added USING (intake_id)
