WITH contracts AS (
  SELECT DISTINCT *, intake_id IN (
    SELECT row_key FROM ${rejected_feed_rows} WHERE table_name = 'subscription_intake') AS bad,
    round(monthly_charges, 2) AS charge,
    age(greatest(coalesce(churn_date, DATE '2024-06-30'), start_date), start_date) AS span
  FROM subscription_intake
), added AS (
  SELECT intake_id,
         (SELECT ifnull(max(subscription_id), 0) FROM subscriptions)
           + row_number() OVER (ORDER BY intake_id) AS subscription_id,
         customer_id, service_id, start_date, charge::DECIMAL(10,2) AS monthly_charges,
         try_cast(charge * greatest(month(span), 1) AS DECIMAL(10,2)) AS total_charges
  FROM contracts WHERE NOT bad
)
SELECT intake_id, if(bad, 'rejected', 'inserted') AS outcome, added.* EXCLUDE (intake_id)
FROM contracts LEFT JOIN added USING (intake_id)
