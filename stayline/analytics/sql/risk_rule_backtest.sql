WITH rules(rule, labels) AS (
  VALUES ('high', ['High Risk']), ('high_or_medium', ['High Risk', 'Medium Risk']), ('nobody', [])
), cells AS (
  SELECT rule,
         count(*) FILTER (churned AND list_contains(labels, risk_category)) AS tp,
         count(*) FILTER (NOT churned AND list_contains(labels, risk_category)) AS fp,
         count(*) FILTER (NOT churned) - fp AS tn, count(*) FILTER (churned) - tp AS fn
  FROM rules LEFT JOIN ${last_quarter_outcomes} ON true GROUP BY rule
)
SELECT *, (tp + tn) / nullif(tp + fp + tn + fn, 0) AS accuracy,
       tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall
FROM cells
