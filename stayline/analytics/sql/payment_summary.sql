SELECT payment_status, count(payment_id) AS count, sum(amount)::DECIMAL(38,2) AS total_amount
FROM payments GROUP BY ALL
