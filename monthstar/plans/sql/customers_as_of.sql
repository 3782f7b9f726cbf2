WITH {{deliveries}},
{{ingest}},
{{layers}}
, c AS (
  SELECT customer_id, arg_max(country, valid_from) AS country, arg_max(gender, valid_from) AS gender,
    arg_max(birth_year, valid_from) AS birth_year
  FROM mart_customer WHERE valid_from <= DATE '2024-06-30' AND DATE '2024-06-30' <= valid_to GROUP BY customer_id
), s AS (
  SELECT customer_id, arg_max(subscription_type, valid_from) AS subscription_type, arg_max(device, valid_from) AS device,
    arg_max(plan_duration, valid_from) AS plan_duration
  FROM mart_subscription WHERE valid_from <= DATE '2024-06-30' AND DATE '2024-06-30' <= valid_to GROUP BY customer_id
)
SELECT c.customer_id, c.country, c.gender, c.birth_year, s.subscription_type, s.device, s.plan_duration
FROM c LEFT JOIN s ON c.customer_id = s.customer_id
