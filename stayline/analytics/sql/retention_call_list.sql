SELECT customer_id, state,
       (row_number() OVER (PARTITION BY state ORDER BY risk_category, charges DESC, customer_id))::INT
         AS call_rank,
       risk_category, charges AS monthly_charges, customer_name || ' <' || email || '>' AS contact
FROM ${retention_offer_assignment} JOIN customers USING (customer_id)
     JOIN (SELECT customer_id, sum(monthly_charges) AS charges FROM subscriptions GROUP BY ALL)
     USING (customer_id)
QUALIFY call_rank <= 20
