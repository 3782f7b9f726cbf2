WITH {{deliveries}}
SELECT c.month, c.feed, c.path, c.modified_at,
  CAST((SELECT count(*) FROM subscription_extract e WHERE e.source_path = c.path) AS BIGINT) AS lines,
  c.superseded
FROM chosen c
