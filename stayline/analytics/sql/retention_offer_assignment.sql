SELECT customer_id, risk_category,
       ('0x' || left(md5('42:offer:' || customer_id), 13))::BIGINT / pow(2, 52) AS draw,
       ['control', 'discount', 'service_call'][floor(3 * draw)::INT + 1] AS offer
FROM ${risk_features_corrected}
WHERE num_subscriptions > 0 AND has_churned = 0 AND risk_category IN ('High Risk', 'Medium Risk')
