WITH {{deliveries}},
{{ingest}},
{{layers}}
SELECT s.record_date, s.subscription_type, CAST(count(*) AS BIGINT) AS subscribers,
  CAST(sum(u.monthly_revenue) AS DECIMAL(20,2)) AS revenue
FROM staged_subscription s JOIN staged_usage u ON s.customer_id = u.customer_id AND s.record_date = u.record_date
GROUP BY s.record_date, s.subscription_type
