WITH cells AS (
  SELECT 'services' AS table_name, * FROM (SELECT COLUMNS(*)::TEXT FROM services)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
  UNION ALL SELECT 'customers', * FROM (SELECT COLUMNS(*)::TEXT FROM customers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
  UNION ALL SELECT 'subscriptions', * FROM (SELECT COLUMNS(*)::TEXT FROM subscriptions)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
  UNION ALL SELECT 'usage_metrics', * FROM (SELECT COLUMNS(*)::TEXT FROM usage_metrics)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
  UNION ALL SELECT 'payments', * FROM (SELECT COLUMNS(*)::TEXT FROM payments)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count
FROM cells GROUP BY ALL
