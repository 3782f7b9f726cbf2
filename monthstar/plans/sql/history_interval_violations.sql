WITH {{deliveries}},
{{ingest}},
{{layers}}
, hv AS (
  SELECT 'customer_history' AS table_name, customer_id, valid_from, valid_to, is_current, record_date FROM customer_versions
  UNION ALL SELECT 'subscription_history', customer_id, valid_from, valid_to, is_current, record_date FROM subscription_versions
), marked AS (
  SELECT *, lag(valid_to) OVER w AS prev_to,
    sum(CASE WHEN is_current OR valid_to = DATE '9999-12-31' THEN 1 ELSE 0 END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS open_seq
  FROM hv WINDOW w AS (PARTITION BY table_name, customer_id ORDER BY valid_from, record_date)
)
SELECT table_name, customer_id, 'open' AS check_name, valid_from FROM marked WHERE (is_current OR valid_to = DATE '9999-12-31') AND open_seq = 2
UNION ALL SELECT table_name, customer_id, 'inverted', valid_from FROM marked WHERE valid_to < valid_from
UNION ALL SELECT table_name, customer_id, 'overlap', valid_from FROM marked WHERE valid_from <= prev_to
UNION ALL SELECT table_name, customer_id, 'gap', valid_from FROM marked WHERE valid_from > prev_to + 1
