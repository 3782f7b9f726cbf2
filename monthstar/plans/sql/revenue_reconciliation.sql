WITH {{deliveries}},
{{ingest}},
{{layers}}
, years AS (SELECT DISTINCT year(month) AS y FROM chosen),
grid AS (SELECT make_date(y, m, 28) AS run_date, fate FROM years, range(1, 13) r(m),
  (VALUES ('rejected'), ('no_user_id'), ('outside_calendar'), ('no_customer'), ('reported')) f(fate)),
amounts AS (
  SELECT run_date, CASE
      WHEN source_path IN (SELECT path FROM rejected) THEN 'rejected'
      WHEN user_id IS NULL THEN 'no_user_id'
      WHEN coalesce(CAST(try_strptime(trim(last_payment_date), '%d.%m.%Y') AS DATE), DATE '1900-01-01')
        NOT BETWEEN DATE '2020-01-01' AND DATE '2030-12-31' THEN 'outside_calendar'
      WHEN CAST(split_part(trim(user_id), '.', 1) AS BIGINT) NOT IN (SELECT customer_id FROM current_customer) THEN 'no_customer'
      ELSE 'reported' END AS fate,
    CASE WHEN regexp_full_match(trim(monthly_revenue), '[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(trim(monthly_revenue) AS DECIMAL(10,2)) END AS revenue
  FROM lines
)
SELECT g.run_date, g.fate, count(a.fate) AS lines, CAST(coalesce(sum(a.revenue), 0) AS DECIMAL(20,2)) AS revenue
FROM grid g LEFT JOIN amounts a ON a.run_date = g.run_date AND a.fate = g.fate GROUP BY g.run_date, g.fate
