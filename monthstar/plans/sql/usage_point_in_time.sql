WITH {{deliveries}},
{{ingest}},
{{layers}}
, cv AS (
  SELECT u.customer_id, u.record_date, u.last_payment_date, arg_max(c.country, c.valid_from) AS country,
    arg_max(c.birth_year, c.valid_from) AS birth_year
  FROM mart_usage u JOIN mart_customer c ON u.customer_id = c.customer_id
   AND c.valid_from <= u.record_date AND u.record_date <= c.valid_to
  GROUP BY ALL
), sv AS (
  SELECT u.customer_id, u.record_date, u.last_payment_date, arg_max(s.subscription_type, s.valid_from) AS subscription_type,
    arg_max(s.device, s.valid_from) AS device
  FROM mart_usage u JOIN mart_subscription s ON u.customer_id = s.customer_id
   AND s.valid_from <= u.record_date AND u.record_date <= s.valid_to
  GROUP BY ALL
)
SELECT u.customer_id, u.record_date, u.last_payment_date, u.monthly_revenue, u.movies_watched, u.series_watched,
  cv.country, cv.birth_year, sv.subscription_type, sv.device
FROM mart_usage u
LEFT JOIN cv ON u.customer_id = cv.customer_id AND u.record_date = cv.record_date AND u.last_payment_date = cv.last_payment_date
LEFT JOIN sv ON u.customer_id = sv.customer_id AND u.record_date = sv.record_date AND u.last_payment_date = sv.last_payment_date
