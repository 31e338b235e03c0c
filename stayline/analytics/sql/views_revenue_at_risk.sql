SELECT v.customer_segment, r.risk_category, count(*) AS active_customers,
       coalesce(sum(v.total_revenue), 0) AS revenue, a.churn_rate_pct AS segment_churn_rate_pct
FROM ${customer_ltv} v JOIN ${risk_features} r USING (customer_id)
     JOIN ${churn_analysis} a ON a.customer_segment IS NOT DISTINCT FROM v.customer_segment
WHERE v.current_status = 'Active'
GROUP BY ALL
