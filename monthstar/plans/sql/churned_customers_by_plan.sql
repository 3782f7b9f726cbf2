WITH {{deliveries}},
{{ingest}},
{{layers}}
, last_seen AS (
  SELECT user_id, max(record_date) AS last_record_date FROM landing GROUP BY user_id
)
SELECT s.last_record_date, coalesce(l.subscription_type, 'N/D') AS subscription_type,
  coalesce(l.country, 'N/D') AS country, CAST(count(*) AS BIGINT) AS churned
FROM last_seen s JOIN landing l ON l.user_id = s.user_id AND l.record_date = s.last_record_date
WHERE s.last_record_date < (SELECT max(run_date) FROM chosen)
GROUP BY ALL
