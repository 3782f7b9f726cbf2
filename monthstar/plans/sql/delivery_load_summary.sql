WITH {{deliveries}},
{{ingest}},
{{layers}}
SELECT c.path, c.month, c.feed,
  CAST(count(l.source_path) AS BIGINT) AS lines,
  CAST(count(l.source_path) FILTER (WHERE l.user_id IS NULL) AS BIGINT) AS keyless,
  c.path NOT IN (SELECT path FROM rejected) AS accepted,
  CAST(CASE WHEN c.path NOT IN (SELECT path FROM rejected)
       THEN count(l.source_path) FILTER (WHERE l.user_id IS NOT NULL) ELSE 0 END AS BIGINT) AS loaded
FROM chosen c LEFT JOIN lines l ON l.source_path = c.path
GROUP BY c.path, c.month, c.feed
