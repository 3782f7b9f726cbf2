WITH {{deliveries}},
{{ingest}},
{{layers}}
SELECT c.customer_id, c.country, c.gender, c.birth_year, c.valid_from AS customer_since,
  s.subscription_type, s.plan_key, s.device, s.device_key, s.plan_duration
FROM current_customer c LEFT JOIN current_subscription s ON c.customer_id = s.customer_id
