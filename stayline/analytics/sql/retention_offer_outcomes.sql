WITH billed AS (
  SELECT *, (SELECT sum(amount) FROM ${billing_schedule} b
             WHERE b.customer_id = m.customer_id AND billing_date BETWEEN day + 1 AND day + 90) AS bills
  FROM ${trial_members} m
), arms AS (
  SELECT offer, count(*) AS customers, count(*) FILTER (accepted) AS accepted_customers,
         sum(churned)::BIGINT AS churned_customers, ifnull(sum(bills), 0) AS revenue,
         ifnull(sum(cost), 0) AS total_cost, avg(churned) AS churn_rate
  FROM billed GROUP BY offer
)
SELECT a.*, 1 - a.churn_rate / nullif(c.churn_rate, 0) AS save_rate,
       (c.churn_rate - a.churn_rate)
         / nullif(sqrt(pooled * (1 - pooled) * (1 / a.customers + 1 / c.customers)), 0) AS z_score,
       (a.revenue - a.total_cost) / a.customers - (c.revenue - c.total_cost) / c.customers AS net_gain
FROM arms a LEFT JOIN arms c ON c.offer = 'control' AND a.offer != 'control',
     LATERAL (SELECT (a.churned_customers + c.churned_customers) / (a.customers + c.customers) AS pooled)
