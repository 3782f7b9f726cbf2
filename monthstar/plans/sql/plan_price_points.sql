WITH {{deliveries}},
{{ingest}},
{{layers}}
SELECT record_date, coalesce(subscription_type, 'N/D') AS subscription_type,
  CAST(coalesce(monthly_revenue, 0) AS DECIMAL(10,2)) AS monthly_revenue, CAST(count(*) AS BIGINT) AS lines
FROM landing GROUP BY ALL
