WITH due AS (
  SELECT customer_id, date_trunc('month', billing_date)::DATE AS month, count(*) AS n,
         sum(amount) AS total
  FROM ${billing_schedule} WHERE billing_date <= DATE '2024-06-30' GROUP BY ALL
), paid AS (
  SELECT customer_id, date_trunc('month', payment_date)::DATE AS month, count(*) AS n,
         sum(amount) AS total
  FROM payments WHERE payment_status = 'Success' AND payment_date <= DATE '2024-06-30' GROUP BY ALL
), compared AS (
  SELECT customer_id, month, ifnull(due.n, 0) AS bills, ifnull(due.total, 0) AS billed,
         ifnull(paid.n, 0) AS receipts, ifnull(paid.total, 0) AS collected
  FROM due FULL JOIN paid USING (customer_id, month) WHERE customer_id IS NOT NULL
)
SELECT *, sum(billed - collected) OVER (PARTITION BY customer_id ORDER BY month) AS balance
FROM compared
