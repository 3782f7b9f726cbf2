WITH {{deliveries}},
{{ingest}},
{{layers}}
, runs AS (SELECT DISTINCT run_date FROM chosen),
numbered AS (SELECT run_date, row_number() OVER (ORDER BY run_date) AS run_no FROM runs),
present AS (SELECT DISTINCT l.user_id, n.run_no FROM landing l JOIN numbered n ON l.record_date = n.run_date),
flows AS (SELECT user_id, run_no, lag(run_no) OVER w AS prev_no, lead(run_no) OVER w AS next_no
          FROM present WINDOW w AS (PARTITION BY user_id ORDER BY run_no))
SELECT n.run_date AS record_date,
  CAST((SELECT count(*) FROM flows f WHERE f.run_no = n.run_no) AS BIGINT) AS present,
  CAST((SELECT count(*) FROM flows f WHERE f.run_no = n.run_no AND f.prev_no IS NULL) AS BIGINT) AS new_customers,
  CAST((SELECT count(*) FROM flows f WHERE f.run_no = n.run_no AND f.prev_no < n.run_no - 1) AS BIGINT) AS returning,
  CAST((SELECT count(*) FROM flows f WHERE f.run_no = n.run_no - 1 AND (f.next_no IS NULL OR f.next_no > n.run_no)) AS BIGINT) AS departed
FROM numbered n
