SELECT f.payment_id, f.customer_id, f.payment_date, f.amount, s.payment_id AS recovery_payment_id,
       (s.payment_date - f.payment_date)::INT AS days_to_recover
FROM payments f LEFT JOIN payments s
  ON s.payment_status = 'Success' AND s.customer_id = f.customer_id AND s.amount = f.amount
 AND s.payment_date BETWEEN f.payment_date AND f.payment_date + 21
 AND (s.payment_date, s.payment_id) > (f.payment_date, f.payment_id)
WHERE f.payment_status = 'Failed'
QUALIFY row_number() OVER (PARTITION BY f.payment_id ORDER BY s.payment_date, s.payment_id) = 1
