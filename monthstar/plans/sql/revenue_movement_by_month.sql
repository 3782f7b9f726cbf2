WITH {{deliveries}},
{{ingest}},
{{layers}}
, dates AS (SELECT record_date, lag(record_date) OVER (ORDER BY record_date) AS previous
  FROM (SELECT DISTINCT record_date FROM staged_usage)),
firsts AS (SELECT customer_id, min(record_date) AS first_date FROM staged_usage GROUP BY customer_id),
pairs AS (
  SELECT d.record_date, u.customer_id, u.monthly_revenue AS now, NULL AS before FROM dates d JOIN staged_usage u USING (record_date)
  UNION ALL SELECT d.record_date, u.customer_id, NULL, u.monthly_revenue FROM dates d JOIN staged_usage u ON u.record_date = d.previous
),
both_months AS (SELECT record_date, customer_id, max(now) AS now, max(before) AS before FROM pairs GROUP BY record_date, customer_id),
amounts AS (
  SELECT record_date, sum(before) AS opening,
    sum(now) FILTER (WHERE first_date = record_date) AS new_revenue,
    sum(now) FILTER (WHERE before IS NULL AND first_date < record_date) AS returning_revenue,
    sum(now - before) FILTER (WHERE now > before) AS increase, sum(before - now) FILTER (WHERE now < before) AS decrease,
    sum(before) FILTER (WHERE now IS NULL) AS departed_revenue, sum(now) AS closing
  FROM both_months JOIN firsts USING (customer_id) GROUP BY record_date
)
SELECT record_date, CAST(coalesce(COLUMNS(* EXCLUDE (record_date)), 0) AS DECIMAL(20,2)) FROM amounts
