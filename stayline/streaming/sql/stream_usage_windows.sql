WITH spread AS (
  SELECT record_date::DATE - unnest(range(7))::INT AS window_start, customer_segment, support_tickets,
         if(satisfaction_score BETWEEN 1 AND 10, satisfaction_score, NULL) AS score
  FROM (SELECT DISTINCT * FROM usage_intake) JOIN customers USING (customer_id)
  WHERE record_date IS NOT NULL
)
SELECT window_start, customer_segment, count(*) AS readings,
       ifnull(sum(support_tickets), 0)::BIGINT AS support_tickets, avg(score) AS avg_satisfaction,
       count(*) FILTER (score < 5) AS unhappy_readings
FROM spread GROUP BY ALL
