files AS (
  SELECT path, modified_at,
    CAST(try_strptime(regexp_extract(path, '^incoming/([0-9]{4}-[0-9]{2})/[^/]+/[^/]+$', 1) || '-01', '%Y-%m-%d') AS DATE) AS month,
    regexp_extract(path, '^incoming/[0-9]{4}-[0-9]{2}/([^/]+)/[^/]+$', 1) AS feed
  FROM drop_files
),
delivery_files AS (
  SELECT * FROM files WHERE month IS NOT NULL AND suffix(path, '.csv')
),
chosen AS (
  SELECT month, feed, path, modified_at, CAST(month + INTERVAL 27 DAY AS DATE) AS run_date, superseded
  FROM (SELECT *, row_number() OVER (PARTITION BY month, feed ORDER BY modified_at DESC, path DESC) AS rn,
               CAST(count(*) OVER (PARTITION BY month, feed) - 1 AS INTEGER) AS superseded
        FROM delivery_files)
  WHERE rn = 1
)
