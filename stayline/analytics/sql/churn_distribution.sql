WITH totals AS (
  SELECT has_churned, count(*) AS everyone,
         (sum(total_spent) * 1000)::HUGEINT // count(total_spent) AS spent_mills,
         (sum(avg_satisfaction) * 1000)::BIGINT // count(avg_satisfaction) AS score_mills
  FROM ${risk_features_subscribers} GROUP BY ALL
)
SELECT has_churned, everyone AS count,
       round(spent_mills::BIGINT * 0.001, 2)::DECIMAL(38,2) AS avg_revenue,
       round(score_mills * 0.001, 2)::DECIMAL(12,2) AS avg_satisfaction
FROM totals
