WITH {{deliveries}},
{{ingest}},
{{layers}}
, labels AS (
  SELECT column_name, label, count(*) AS n FROM (
    SELECT 'subscription_type' AS column_name, subscription_type AS label FROM landing
    UNION ALL SELECT 'device', device FROM landing
    UNION ALL SELECT 'plan_duration', plan_duration FROM landing
    UNION ALL SELECT 'country', country FROM landing
    UNION ALL SELECT 'gender', gender FROM landing)
  WHERE label IS NOT NULL GROUP BY column_name, label
), folded AS (SELECT *, lower(trim(label)) AS folded FROM labels)
SELECT column_name, folded, CAST(count(*) AS INTEGER) AS variants, CAST(sum(n) AS BIGINT) AS row_count,
  (SELECT f2.label FROM folded f2 WHERE f2.column_name = f.column_name AND f2.folded = f.folded
   ORDER BY f2.n DESC, f2.label ASC LIMIT 1) AS most_common
FROM folded f GROUP BY column_name, folded HAVING count(*) >= 2
