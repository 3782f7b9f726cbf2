WITH ordered AS (
  SELECT *, max(date_trunc('month', run_date)) OVER (ORDER BY requested_at, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
  FROM load_runs
), flagged AS (
  SELECT *, max_before IS NULL OR date_trunc('month', run_date) > max_before AS is_load FROM ordered
), latest AS (
  SELECT *, last(CASE WHEN is_load THEN run_date END IGNORE NULLS) OVER (ORDER BY requested_at, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS l
  FROM flagged
)
SELECT run_id, run_date, requested_at,
  CASE WHEN is_load THEN 'load' WHEN run_date = l THEN 'redo' ELSE 'refuse' END AS action
FROM latest
