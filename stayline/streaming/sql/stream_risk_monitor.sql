SELECT customer_id, avg_satisfaction, total_support_tickets, failed_payments_count, risk_category
FROM ${risk_features_corrected}
WHERE customer_id IN (
  SELECT customer_id FROM payments
  UNION SELECT customer_id FROM usage_metrics WHERE record_date >= DATE '2024-03-30')
