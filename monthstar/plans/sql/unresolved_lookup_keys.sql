WITH {{deliveries}},
{{ingest}},
{{layers}}
SELECT record_date, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE plan_key = 0) AS BIGINT) AS plan_key_zero,
  CAST(count(*) FILTER (WHERE device_key = 0) AS BIGINT) AS device_key_zero
FROM conformed_subscription GROUP BY record_date
