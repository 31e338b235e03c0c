WITH attempts AS (
  SELECT DISTINCT *, intake_id IN (
    SELECT row_key FROM ${rejected_feed_rows} WHERE table_name = 'payment_intake') AS bad
  FROM payment_intake
), added AS (
  SELECT intake_id,
         (SELECT ifnull(max(payment_id), 0) FROM payments) + row_number() OVER (ORDER BY intake_id)
           AS payment_id,
         customer_id, payment_date::DATE AS payment_date, round(amount, 2)::DECIMAL(10,2) AS amount,
         payment_status, round(late_fee, 2)::DECIMAL(10,2) AS late_fee
  FROM attempts WHERE NOT bad
)
SELECT intake_id, if(bad, 'rejected', 'inserted') AS outcome, added.* EXCLUDE (intake_id)
FROM attempts LEFT JOIN added USING (intake_id)
