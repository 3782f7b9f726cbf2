WITH {{deliveries}}
SELECT path, month, modified_at,
  CAST(date_diff('day', run_date, CAST(timezone('UTC', modified_at) AS DATE)) AS INTEGER) AS days_late
FROM chosen WHERE CAST(timezone('UTC', modified_at) AS DATE) > run_date
