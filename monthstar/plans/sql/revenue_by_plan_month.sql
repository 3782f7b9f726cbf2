WITH {{deliveries}},
{{ingest}},
{{layers}}
, sv AS (
  SELECT u.customer_id, u.record_date, arg_max(s.subscription_type, s.valid_from) AS subscription_type
  FROM mart_usage u JOIN mart_subscription s ON u.customer_id = s.customer_id
   AND s.valid_from <= u.record_date AND u.record_date <= s.valid_to
  GROUP BY ALL
)
SELECT u.record_date, sv.subscription_type, CAST(count(*) AS BIGINT) AS facts,
  CAST(sum(u.monthly_revenue) AS DECIMAL(20,2)) AS total_revenue
FROM mart_usage u LEFT JOIN sv ON u.customer_id = sv.customer_id AND u.record_date = sv.record_date
GROUP BY ALL
