WITH traits AS (
  SELECT has_churned, avg(has_churned) OVER () AS overall,
         floor(avg_satisfaction)::BIGINT::TEXT AS satisfaction,
         if(total_support_tickets < 5, total_support_tickets::TEXT, '5+') AS tickets,
         if(failed_payments_count < 5, failed_payments_count::TEXT, '5+') AS failed_payments,
         (floor(age / 10) * 10)::BIGINT::TEXT AS age, gender,
         has_paperless_billing::TEXT AS paperless
  FROM ${risk_features_corrected}
)
SELECT factor, level, count(*) AS customers, sum(has_churned)::BIGINT AS churned_customers,
       avg(has_churned) AS churn_rate, avg(has_churned) / nullif(max(overall), 0) AS lift
FROM traits UNPIVOT INCLUDE NULLS (
  level FOR factor IN (satisfaction, tickets, failed_payments, age, gender, paperless))
GROUP BY ALL
