WITH {{deliveries}},
{{ingest}},
{{layers}}
, prev AS (
  SELECT *, lag(subscription_type) OVER w AS p_type, lag(device) OVER w AS p_device,
    lag(plan_duration) OVER w AS p_duration, row_number() OVER w AS seq
  FROM subscription_versions WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from, record_date)
), moves AS (
  SELECT record_date, 'subscription_type' AS attribute, p_type AS from_value, subscription_type AS to_value FROM prev WHERE seq > 1 AND p_type IS DISTINCT FROM subscription_type
  UNION ALL SELECT record_date, 'device', p_device, device FROM prev WHERE seq > 1 AND p_device IS DISTINCT FROM device
  UNION ALL SELECT record_date, 'plan_duration', p_duration, plan_duration FROM prev WHERE seq > 1 AND p_duration IS DISTINCT FROM plan_duration
)
SELECT record_date, attribute, from_value, to_value, CAST(count(*) AS BIGINT) AS changes
FROM moves GROUP BY ALL
