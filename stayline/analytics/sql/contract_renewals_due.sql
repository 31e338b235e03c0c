WITH anniversaries AS (
  SELECT subscription_id, start_date, contract_length_months,
         unnest(range(1, date_diff('month', start_date, DATE '2024-09-30') + 1))::INT AS months
  FROM subscriptions JOIN services USING (service_id) WHERE contract_length_months > 0
), terms AS (
  SELECT subscription_id, min(start_date + to_months(months))::DATE AS term_end
  FROM anniversaries
  WHERE months % contract_length_months = 0 AND start_date + to_months(months) > DATE '2024-06-30'
  GROUP BY ALL
)
SELECT subscription_id, customer_id, coalesce(end_date, term_end) AS renewal_date,
       (renewal_date - DATE '2024-06-30')::INT AS days_left, monthly_charges, risk_category
FROM subscriptions LEFT JOIN terms USING (subscription_id)
     JOIN ${risk_features_corrected} USING (customer_id)
WHERE churn_date IS NULL AND start_date <= DATE '2024-06-30'
  AND renewal_date BETWEEN DATE '2024-07-01' AND DATE '2024-09-30'
