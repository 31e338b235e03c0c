WITH forms AS (
  SELECT DISTINCT *, intake_id IN (
    SELECT row_key FROM ${rejected_feed_rows} WHERE table_name = 'customer_intake') AS bad
  FROM customer_intake
), added AS (
  SELECT intake_id,
         (SELECT ifnull(max(customer_id), 0) FROM customers) + row_number() OVER (ORDER BY intake_id)
           AS customer_id,
         customer_name, email, age::INT AS age, signup_date::DATE AS signup_date, 'USA' AS country,
         TIMESTAMP '2024-06-30' AS created_at
  FROM forms f
  WHERE NOT bad AND NOT EXISTS (FROM customers o WHERE o.email = f.email)
    AND NOT EXISTS (FROM forms o WHERE NOT o.bad AND o.email = f.email AND o.intake_id < f.intake_id)
)
SELECT intake_id,
       CASE WHEN bad THEN 'rejected' WHEN customer_id IS NULL THEN 'skipped' ELSE 'inserted' END
         AS outcome,
       added.* EXCLUDE (intake_id)
FROM forms LEFT JOIN added USING (intake_id)
