SELECT *, count(*) OVER () AS risk_features_count FROM ${risk_features} ORDER BY customer_id LIMIT 5
