SELECT customer_id, (last_churn_date IS NOT NULL)::INT AS has_churned,
       ('0x' || left(md5('42:holdout:' || customer_id), 13))::BIGINT / pow(2, 52) < 0.2 AS is_test
FROM ${customer_ltv}
