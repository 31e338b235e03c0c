SELECT payment_date AS payment_day, payment_status, count(*) AS payments,
       sum(amount) AS total_amount, ifnull(sum(late_fee), 0) AS total_late_fees
FROM ${payment_load} WHERE outcome = 'inserted' GROUP BY ALL
