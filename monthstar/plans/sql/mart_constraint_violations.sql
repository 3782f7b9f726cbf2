WITH {{deliveries}},
{{ingest}},
{{layers}}
, v AS (
  SELECT 'mart_customer' AS table_name, 'duplicate_key' AS check_name,
    customer_id || '|' || strftime(valid_from, '%Y-%m-%d') AS key_text, count(*) AS occurrences
  FROM mart_customer GROUP BY customer_id, valid_from HAVING count(*) > 1
  UNION ALL SELECT 'mart_subscription', 'duplicate_key', customer_id || '|' || strftime(valid_from, '%Y-%m-%d'), count(*)
  FROM mart_subscription GROUP BY customer_id, valid_from HAVING count(*) > 1
  UNION ALL SELECT 'mart_usage', 'duplicate_key', customer_id || '|' || last_payment_date_key || '|' || record_date_key, count(*)
  FROM mart_usage GROUP BY customer_id, last_payment_date_key, record_date_key HAVING count(*) > 1
  UNION ALL SELECT 'mart_customer', 'open_versions', CAST(customer_id AS VARCHAR), count(*)
  FROM current_customer GROUP BY customer_id HAVING count(*) > 1
  UNION ALL SELECT 'mart_subscription', 'open_versions', CAST(customer_id AS VARCHAR), count(*)
  FROM current_subscription GROUP BY customer_id HAVING count(*) > 1
)
SELECT table_name, check_name, key_text, CAST(occurrences AS BIGINT) AS occurrences FROM v
