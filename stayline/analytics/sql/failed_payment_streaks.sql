WITH marked AS (
  SELECT *, count(*) FILTER (payment_status IS DISTINCT FROM 'Failed') OVER history AS breaks,
         lead(payment_id) OVER history IS NULL AS is_latest
  FROM payments WHERE customer_id IS NOT NULL
  WINDOW history AS (PARTITION BY customer_id ORDER BY payment_date, payment_id)
)
SELECT first(payment_id ORDER BY payment_date, payment_id) AS first_payment_id, customer_id,
       min(payment_date) AS first_date, max(payment_date) AS last_date, count(*) AS failures,
       sum(amount) AS failed_amount, bool_or(is_latest) AS still_open
FROM marked WHERE payment_status = 'Failed'
GROUP BY customer_id, breaks HAVING count(*) >= 2
