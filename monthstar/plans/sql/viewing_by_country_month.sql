WITH {{deliveries}},
{{ingest}},
{{layers}}
SELECT u.record_date, c.country, CAST(count(*) AS BIGINT) AS facts,
  CAST(sum(u.movies_watched) AS BIGINT) AS total_movies, CAST(sum(u.series_watched) AS BIGINT) AS total_series,
  CAST(sum(u.movies_watched) AS DOUBLE) / count(*) AS avg_movies, CAST(sum(u.series_watched) AS DOUBLE) / count(*) AS avg_series
FROM mart_usage u JOIN current_customer c ON u.customer_id = c.customer_id GROUP BY u.record_date, c.country
