-- The AUC is the Mann-Whitney statistic, from the mean ranks of the churned.
WITH numbers AS (
  SELECT has_churned, COLUMNS(* EXCLUDE (customer_id, customer_segment, gender, has_churned,
                                         has_paperless_billing, risk_category))::DOUBLE
  FROM ${risk_features_corrected} RIGHT JOIN (SELECT 1 AS one) ON true
), cells AS (
  SELECT feature, value, if(value IS NULL, NULL, has_churned) AS label,
         rank() OVER (PARTITION BY feature ORDER BY value NULLS LAST)
           + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS place
  FROM numbers UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (has_churned, one))))
)
SELECT feature, count(value) AS customers, avg(value) FILTER (label = 1) AS mean_churned,
       avg(value) FILTER (label = 0) AS mean_retained,
       if(min(value) < max(value) AND min(label) < max(label), corr(value, label), NULL) AS correlation,
       (sum(place * label) - sum(label) * (sum(label) + 1) / 2)
         / nullif(sum(label) * sum(1 - label), 0) AS auc
FROM cells GROUP BY feature
