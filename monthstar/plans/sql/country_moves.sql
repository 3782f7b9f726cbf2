WITH {{deliveries}},
{{ingest}},
{{layers}}
, prev AS (
  SELECT *, lag(country) OVER w AS p_country, row_number() OVER w AS seq
  FROM customer_versions WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from, record_date)
)
SELECT p_country AS from_country, country AS to_country, CAST(count(*) AS BIGINT) AS moves,
  CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM prev WHERE seq > 1 AND p_country IS DISTINCT FROM country GROUP BY ALL
