WITH {{deliveries}}
SELECT f.path,
  CASE WHEN d.path IS NOT NULL THEN 'superseded' ELSE 'not_delivery' END AS reason,
  CASE WHEN d.path IS NOT NULL THEN c.path END AS replaced_by
FROM files f
LEFT JOIN delivery_files d ON f.path = d.path
LEFT JOIN chosen c ON d.month = c.month AND d.feed = c.feed
WHERE f.path NOT IN (SELECT path FROM chosen)
