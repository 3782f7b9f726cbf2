WITH {{deliveries}},
{{ingest}},
{{layers}}
SELECT record_date, CAST(count(*) AS BIGINT) AS facts,
  CAST(count(*) FILTER (WHERE last_payment_date < date_trunc('month', record_date)) AS BIGINT) AS late,
  CAST(max(CASE WHEN last_payment_date < date_trunc('month', record_date)
    THEN (year(record_date) - year(last_payment_date)) * 12 + month(record_date) - month(last_payment_date) END) AS INTEGER) AS months_late_max
FROM mart_usage GROUP BY record_date
