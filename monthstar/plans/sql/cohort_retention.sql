WITH {{deliveries}},
{{ingest}},
{{layers}}
, firsts AS (SELECT user_id, min(record_date) AS cohort FROM landing GROUP BY user_id),
sizes AS (SELECT cohort, count(*) AS cohort_customers FROM firsts GROUP BY cohort),
dates AS (SELECT DISTINCT record_date FROM landing),
seen AS (SELECT cohort, record_date, count(*) AS present, sum(monthly_revenue) AS revenue
  FROM landing JOIN firsts USING (user_id) GROUP BY cohort, record_date)
SELECT s.cohort, d.record_date, s.cohort_customers, coalesce(n.present, 0) AS present,
  coalesce(n.present, 0) / s.cohort_customers AS retention, CAST(coalesce(n.revenue, 0) AS DECIMAL(20,2)) AS revenue
FROM sizes s JOIN dates d ON d.record_date >= s.cohort
LEFT JOIN seen n ON n.cohort = s.cohort AND n.record_date = d.record_date
