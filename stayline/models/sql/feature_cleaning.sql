SELECT customer_id,
       coalesce(age, (SELECT list(age ORDER BY age NULLS LAST)[(count(age) + 1) // 2] FROM customers), 0)
         AS age,
       ifnull(gender, 'Unknown') AS gender, ifnull(customer_segment, 'Unknown') AS customer_segment,
       (c.age IS NULL)::INT + (c.gender IS NULL)::INT + (c.customer_segment IS NULL)::INT
         AS filled_values
FROM customers c
