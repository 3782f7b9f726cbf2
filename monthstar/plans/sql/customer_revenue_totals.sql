WITH {{deliveries}},
{{ingest}},
{{layers}}
SELECT customer_id, CAST(count(*) AS BIGINT) AS months,
  CAST(sum(monthly_revenue) AS DECIMAL(20,2)) AS total_revenue, CAST(sum(movies_watched) AS BIGINT) AS total_movies,
  CAST(sum(series_watched) AS BIGINT) AS total_series, min(record_date) AS first_record, max(record_date) AS last_record
FROM mart_usage GROUP BY customer_id
