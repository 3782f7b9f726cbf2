WITH {{deliveries}},
{{ingest}},
{{layers}}
, last_seen AS (SELECT user_id, max(record_date) AS last_record FROM landing GROUP BY user_id),
tenures AS (
  SELECT c.country, greatest(0, 12 * (year(last_record) - year(join_date)) + month(last_record) - month(join_date)
    - CASE WHEN day(join_date) > day(last_record) THEN 1 ELSE 0 END) AS months
  FROM current_customer c JOIN last_seen l ON c.customer_id = l.user_id
)
SELECT country, count(*) AS customers, avg(months) AS avg_months, median(months) AS median_months,
  CAST(max(months) AS INTEGER) AS max_months
FROM tenures GROUP BY country
