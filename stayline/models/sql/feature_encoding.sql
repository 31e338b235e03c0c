SELECT customer_id, has_churned AS label,
       [c.age::DOUBLE, account_age_days, num_subscriptions, active_subscriptions, avg_monthly_charges,
        total_spent, avg_data_usage, avg_call_minutes, total_support_tickets, avg_satisfaction,
        failed_payments_count, avg_late_fees]
       || [has_paperless_billing,
           c.customer_segment = 'Premium', c.customer_segment = 'Standard',
           c.customer_segment = 'Basic', c.customer_segment NOT IN ('Premium', 'Standard', 'Basic'),
           c.gender = 'Male', c.gender = 'Female', c.gender = 'Other',
           c.gender NOT IN ('Male', 'Female', 'Other')]::DOUBLE[] AS features
FROM ${risk_features_corrected} JOIN ${feature_cleaning} c USING (customer_id)
