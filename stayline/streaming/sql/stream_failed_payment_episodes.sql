WITH failures AS (
  SELECT *, payment_date > INTERVAL 72 HOURS + lag(payment_date)
            OVER (PARTITION BY customer_id ORDER BY payment_date) AS after_pause
  FROM (SELECT DISTINCT * FROM payment_intake)
  WHERE payment_status = 'Failed' AND customer_id IS NOT NULL AND payment_date IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY customer_id ORDER BY payment_date)
            AS episode
  FROM failures
)
SELECT customer_id, min(payment_date) AS first_failure, max(payment_date) AS last_failure,
       count(*) AS failures, ifnull(sum(amount), 0) AS failed_amount
FROM numbered GROUP BY customer_id, episode
