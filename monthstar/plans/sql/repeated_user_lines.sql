SELECT source_path, uid AS user_id, CAST(count(*) AS BIGINT) AS lines,
  CAST(count(DISTINCT (source_path, user_id, subscription_type, monthly_revenue, join_date, last_payment_date, country, age, gender, device, plan_duration, active_profiles, household_profile_ind, movies_watched, series_watched)) AS BIGINT) AS distinct_lines
FROM (SELECT *, trim(CASE WHEN user_id IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'n/a', '#N/A') THEN NULL ELSE user_id END) AS uid FROM subscription_extract)
WHERE uid IS NOT NULL
GROUP BY source_path, uid HAVING count(*) > 1
