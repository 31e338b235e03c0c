WITH dated AS (
  SELECT *, generate_series(start_date, ifnull(churn_date, DATE '2024-06-30'), to_months(1)) AS dates
  FROM subscriptions
)
SELECT subscription_id, unnest(dates)::DATE AS billing_date,
       generate_subscripts(dates, 1)::INT AS bill_number, customer_id, monthly_charges AS amount
FROM dated
