SELECT intake_id, customer_name, email, age, signup_date, country
FROM ${customer_load} WHERE outcome = 'inserted'
