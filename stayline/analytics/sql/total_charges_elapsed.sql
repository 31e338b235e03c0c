WITH aged AS (
  SELECT subscription_id, monthly_charges,
         age(greatest(coalesce(churn_date, DATE '2024-06-30'), start_date), start_date) AS span,
         (12 * year(span) + month(span))::INT AS whole_months
  FROM subscriptions
)
SELECT subscription_id, whole_months,
       (monthly_charges * greatest(whole_months, 1))::DECIMAL(18,2) AS elapsed_total,
       (monthly_charges * greatest(month(span), 1))::DECIMAL(18,2) AS component_total,
       (elapsed_total - component_total)::DECIMAL(18,2) AS shortfall
FROM aged
