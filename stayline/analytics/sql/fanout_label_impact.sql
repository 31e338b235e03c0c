SELECT seen.risk_category AS view_category, fixed.risk_category AS corrected_category,
       count(*) AS customers, sum(s * u * p)::DECIMAL(38,0) AS joined_rows,
       sum(seen.total_spent) AS view_total_spent, sum(fixed.total_spent) AS corrected_total_spent
FROM ${risk_features} seen JOIN ${risk_features_corrected} fixed USING (customer_id)
     JOIN ${customer_activity} USING (customer_id)
GROUP BY ALL
