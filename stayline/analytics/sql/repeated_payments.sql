SELECT payment_id, customer_id, payment_date, amount,
       min(payment_id) OVER charge AS original_payment_id, count(*) OVER charge AS group_size
FROM payments WHERE payment_status = 'Success' AND customer_id IS NOT NULL
WINDOW charge AS (PARTITION BY customer_id, payment_date, amount)
QUALIFY payment_id > original_payment_id
