SELECT a.service_id AS from_service_id, b.service_id AS to_service_id, count(*) AS moves,
       count(*) FILTER (b.monthly_charges > a.monthly_charges) AS upgrades,
       count(*) FILTER (b.monthly_charges < a.monthly_charges) AS downgrades,
       sum(b.monthly_charges) - sum(a.monthly_charges) AS monthly_charges_change
FROM ${subscription_history} a JOIN ${subscription_history} b
  ON b.subscription_id = a.subscription_id AND b.version = a.version + 1
WHERE a.service_id IS DISTINCT FROM b.service_id
GROUP BY ALL
