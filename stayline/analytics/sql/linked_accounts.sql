WITH RECURSIVE contacts AS (
  SELECT customer_id,
         'email ' || translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                               'abcdefghijklmnopqrstuvwxyz') AS contact
  FROM customers WHERE trim(email, ' ') <> ''
  UNION ALL
  SELECT customer_id, 'phone ' || regexp_replace(phone, '[^0-9]', '', 'g')
  FROM customers WHERE regexp_matches(phone, '[1-9]')
), reached(customer_id, other) AS (
  SELECT customer_id, customer_id FROM customers
  UNION
  SELECT r.customer_id, b.customer_id
  FROM reached r JOIN contacts a ON a.customer_id = r.other JOIN contacts b USING (contact)
)
SELECT r.customer_id, min(other) AS group_id, count(*) AS group_size,
       count(last_churn_date) AS churned_in_group
FROM reached r JOIN ${customer_ltv} v ON v.customer_id = r.other
GROUP BY ALL
