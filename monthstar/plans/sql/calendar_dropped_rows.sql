WITH {{deliveries}},
{{ingest}},
{{layers}}
, ins AS (
  SELECT record_date AS run_date, 'customer' AS table_name,
    join_date BETWEEN DATE '2020-01-01' AND DATE '2030-12-31' AND record_date BETWEEN DATE '2020-01-01' AND DATE '2030-12-31' AS kept FROM customer_versions
  UNION ALL SELECT record_date, 'subscription',
    join_date BETWEEN DATE '2020-01-01' AND DATE '2030-12-31' AND record_date BETWEEN DATE '2020-01-01' AND DATE '2030-12-31' FROM subscription_versions
  UNION ALL SELECT record_date, 'usage',
    last_payment_date BETWEEN DATE '2020-01-01' AND DATE '2030-12-31' AND record_date BETWEEN DATE '2020-01-01' AND DATE '2030-12-31' FROM staged_usage
), grid AS (SELECT DISTINCT c.run_date, t.table_name FROM chosen c,
  (VALUES ('customer'), ('subscription'), ('usage')) t(table_name))
SELECT g.run_date, g.table_name,
  CAST(count(i.kept) FILTER (WHERE i.kept) AS BIGINT) AS kept,
  CAST(count(i.kept) FILTER (WHERE NOT i.kept) AS BIGINT) AS dropped
FROM grid g LEFT JOIN ins i ON g.run_date = i.run_date AND g.table_name = i.table_name
GROUP BY g.run_date, g.table_name
