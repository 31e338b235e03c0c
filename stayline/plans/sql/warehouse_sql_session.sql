SELECT customer_id, customer_name,
       (SELECT service_name FROM subscriptions s LEFT JOIN services USING (service_id)
        WHERE s.customer_id = l.customer_id
        ORDER BY start_date DESC, subscription_id DESC LIMIT 1) AS service_name,
       (SELECT max(record_date) FROM usage_metrics u WHERE u.customer_id = l.customer_id)
         AS last_reading_date,
       (SELECT max(payment_date) FROM payments p
        WHERE p.customer_id = l.customer_id AND payment_status = 'Success') AS last_payment_date,
       current_status, risk_category, churn_rate_pct AS segment_churn_rate_pct
FROM ${customer_ltv} l JOIN ${risk_features} r USING (customer_id)
JOIN ${churn_analysis} a ON a.customer_segment IS NOT DISTINCT FROM l.customer_segment
