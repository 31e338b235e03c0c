SELECT subscription_id, monthly_charges, greatest(whole_months % 12, 1) AS billed_months,
       try_cast(component_total AS DECIMAL(10,2)) AS total_charges
FROM subscriptions JOIN ${total_charges_elapsed} USING (subscription_id)
