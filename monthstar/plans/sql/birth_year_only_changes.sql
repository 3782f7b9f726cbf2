WITH {{deliveries}},
{{ingest}},
{{layers}}
, prev AS (
  SELECT *, lag(country) OVER w AS p_country, lag(gender) OVER w AS p_gender,
    lag(join_date) OVER w AS p_join_date, lag(birth_year) OVER w AS p_birth_year, row_number() OVER w AS seq
  FROM customer_versions WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from, record_date)
)
SELECT customer_id, record_date, p_birth_year AS old_birth_year, birth_year AS new_birth_year
FROM prev WHERE seq > 1 AND country = p_country AND gender = p_gender AND join_date = p_join_date
  AND birth_year <> p_birth_year
