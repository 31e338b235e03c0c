WITH firsts AS (
  SELECT *, offered_at::DATE AS day FROM retention_offers
  WHERE offer IN ('control', 'discount', 'service_call')
    AND customer_id IN (SELECT customer_id FROM customers)
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY offered_at, offer_id) = 1
)
SELECT *, EXISTS (FROM subscriptions s WHERE s.customer_id = f.customer_id
                  AND churn_date BETWEEN day + 1 AND day + 90)::INT AS churned
FROM firsts f
WHERE day <= DATE '2024-04-01'
  AND EXISTS (FROM subscriptions s WHERE s.customer_id = f.customer_id AND start_date <= day)
  AND NOT EXISTS (FROM subscriptions s WHERE s.customer_id = f.customer_id AND churn_date <= day)
