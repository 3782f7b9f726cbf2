WITH ordered AS (
  SELECT *, max(date_trunc('month', run_date)) OVER (ORDER BY requested_at, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
  FROM load_runs
), flagged AS (
  SELECT *, max_before IS NULL OR date_trunc('month', run_date) > max_before AS is_load FROM ordered
), latest AS (
  SELECT *, last(CASE WHEN is_load THEN run_date END IGNORE NULLS) OVER (ORDER BY requested_at, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS l
  FROM flagged
), accepted AS (
  SELECT * FROM latest WHERE is_load OR run_date = l
), last_accepted AS (
  SELECT * FROM accepted ORDER BY requested_at DESC, run_id DESC LIMIT 1
)
SELECT run_date, run_id, status, finished_step FROM last_accepted
WHERE status IS NULL OR status <> 'succeeded'
