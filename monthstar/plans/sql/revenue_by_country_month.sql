WITH {{deliveries}},
{{ingest}},
{{layers}}
SELECT u.record_date, c.country, CAST(sum(u.monthly_revenue) AS DECIMAL(20,2)) AS total_revenue,
  CAST(count(*) AS BIGINT) AS facts FROM mart_usage u JOIN current_customer c ON u.customer_id = c.customer_id GROUP BY ALL
