WITH {{deliveries}},
{{ingest}},
{{layers}}
, t AS (
  SELECT c.country, CAST(sum(u.monthly_revenue) AS DECIMAL(20,2)) AS total_revenue,
    CAST(count(DISTINCT u.customer_id) AS BIGINT) AS customers, CAST(count(*) AS BIGINT) AS facts
  FROM mart_usage u JOIN current_customer c ON u.customer_id = c.customer_id GROUP BY c.country)
SELECT *, CAST(row_number() OVER (ORDER BY total_revenue DESC, country) AS INTEGER) AS revenue_rank FROM t
