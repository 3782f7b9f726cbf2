SELECT 'user_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE (CASE WHEN user_id IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'n/a', '#N/A') THEN NULL ELSE user_id END) IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE (CASE WHEN user_id IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'n/a', '#N/A') THEN NULL ELSE user_id END) IS NOT NULL AND (CASE WHEN regexp_full_match(trim((CASE WHEN user_id IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'n/a', '#N/A') THEN NULL ELSE user_id END)), '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim((CASE WHEN user_id IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'n/a', '#N/A') THEN NULL ELSE user_id END)), '^([0-9]+)', 1) AS BIGINT) END) IS NULL) AS BIGINT) AS bad, CAST(0 AS BIGINT) AS over_width
FROM subscription_extract
UNION ALL
SELECT 'subscription_type' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE (CASE WHEN subscription_type IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'n/a', '#N/A') THEN NULL ELSE subscription_type END) IS NULL) AS BIGINT) AS nulls,
  CAST(0 AS BIGINT) AS bad, CAST(count(*) FILTER (WHERE length((CASE WHEN subscription_type IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'n/a', '#N/A') THEN NULL ELSE subscription_type END)) > 20) AS BIGINT) AS over_width
FROM subscription_extract
UNION ALL
SELECT 'monthly_revenue' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE (CASE WHEN monthly_revenue IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'n/a', '#N/A') THEN NULL ELSE monthly_revenue END) IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE (CASE WHEN monthly_revenue IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'n/a', '#N/A') THEN NULL ELSE monthly_revenue END) IS NOT NULL AND (CASE WHEN regexp_full_match(trim((CASE WHEN monthly_revenue IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'n/a', '#N/A') THEN NULL ELSE monthly_revenue END)), '[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(trim((CASE WHEN monthly_revenue IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'n/a', '#N/A') THEN NULL ELSE monthly_revenue END)) AS DECIMAL(10,2)) END) IS NULL) AS BIGINT) AS bad, CAST(0 AS BIGINT) AS over_width
FROM subscription_extract
UNION ALL
SELECT 'join_date' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE (CASE WHEN join_date IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'n/a', '#N/A') THEN NULL ELSE join_date END) IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE (CASE WHEN join_date IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'n/a', '#N/A') THEN NULL ELSE join_date END) IS NOT NULL AND (CASE WHEN regexp_full_match(trim((CASE WHEN join_date IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'n/a', '#N/A') THEN NULL ELSE join_date END)), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN CAST(try_strptime(trim((CASE WHEN join_date IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'n/a', '#N/A') THEN NULL ELSE join_date END)), '%d.%m.%Y') AS DATE) END) IS NULL) AS BIGINT) AS bad, CAST(0 AS BIGINT) AS over_width
FROM subscription_extract
UNION ALL
SELECT 'last_payment_date' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE (CASE WHEN last_payment_date IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'n/a', '#N/A') THEN NULL ELSE last_payment_date END) IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE (CASE WHEN last_payment_date IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'n/a', '#N/A') THEN NULL ELSE last_payment_date END) IS NOT NULL AND (CASE WHEN regexp_full_match(trim((CASE WHEN last_payment_date IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'n/a', '#N/A') THEN NULL ELSE last_payment_date END)), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN CAST(try_strptime(trim((CASE WHEN last_payment_date IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'n/a', '#N/A') THEN NULL ELSE last_payment_date END)), '%d.%m.%Y') AS DATE) END) IS NULL) AS BIGINT) AS bad, CAST(0 AS BIGINT) AS over_width
FROM subscription_extract
UNION ALL
SELECT 'country' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE (CASE WHEN country IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'n/a', '#N/A') THEN NULL ELSE country END) IS NULL) AS BIGINT) AS nulls,
  CAST(0 AS BIGINT) AS bad, CAST(count(*) FILTER (WHERE length((CASE WHEN country IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'n/a', '#N/A') THEN NULL ELSE country END)) > 50) AS BIGINT) AS over_width
FROM subscription_extract
UNION ALL
SELECT 'age' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE (CASE WHEN age IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'n/a', '#N/A') THEN NULL ELSE age END) IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE (CASE WHEN age IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'n/a', '#N/A') THEN NULL ELSE age END) IS NOT NULL AND (CASE WHEN regexp_full_match(trim((CASE WHEN age IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'n/a', '#N/A') THEN NULL ELSE age END)), '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim((CASE WHEN age IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'n/a', '#N/A') THEN NULL ELSE age END)), '^([0-9]+)', 1) AS INTEGER) END) IS NULL) AS BIGINT) AS bad, CAST(0 AS BIGINT) AS over_width
FROM subscription_extract
UNION ALL
SELECT 'gender' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE (CASE WHEN gender IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'n/a', '#N/A') THEN NULL ELSE gender END) IS NULL) AS BIGINT) AS nulls,
  CAST(0 AS BIGINT) AS bad, CAST(count(*) FILTER (WHERE length((CASE WHEN gender IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'n/a', '#N/A') THEN NULL ELSE gender END)) > 10) AS BIGINT) AS over_width
FROM subscription_extract
UNION ALL
SELECT 'device' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE (CASE WHEN device IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'n/a', '#N/A') THEN NULL ELSE device END) IS NULL) AS BIGINT) AS nulls,
  CAST(0 AS BIGINT) AS bad, CAST(count(*) FILTER (WHERE length((CASE WHEN device IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'n/a', '#N/A') THEN NULL ELSE device END)) > 20) AS BIGINT) AS over_width
FROM subscription_extract
UNION ALL
SELECT 'plan_duration' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE (CASE WHEN plan_duration IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'n/a', '#N/A') THEN NULL ELSE plan_duration END) IS NULL) AS BIGINT) AS nulls,
  CAST(0 AS BIGINT) AS bad, CAST(count(*) FILTER (WHERE length((CASE WHEN plan_duration IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'n/a', '#N/A') THEN NULL ELSE plan_duration END)) > 20) AS BIGINT) AS over_width
FROM subscription_extract
UNION ALL
SELECT 'active_profiles' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE (CASE WHEN active_profiles IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'n/a', '#N/A') THEN NULL ELSE active_profiles END) IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE (CASE WHEN active_profiles IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'n/a', '#N/A') THEN NULL ELSE active_profiles END) IS NOT NULL AND (CASE WHEN regexp_full_match(trim((CASE WHEN active_profiles IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'n/a', '#N/A') THEN NULL ELSE active_profiles END)), '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim((CASE WHEN active_profiles IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'n/a', '#N/A') THEN NULL ELSE active_profiles END)), '^([0-9]+)', 1) AS INTEGER) END) IS NULL) AS BIGINT) AS bad, CAST(0 AS BIGINT) AS over_width
FROM subscription_extract
UNION ALL
SELECT 'household_profile_ind' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE (CASE WHEN household_profile_ind IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'n/a', '#N/A') THEN NULL ELSE household_profile_ind END) IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE (CASE WHEN household_profile_ind IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'n/a', '#N/A') THEN NULL ELSE household_profile_ind END) IS NOT NULL AND (CASE WHEN regexp_full_match(trim((CASE WHEN household_profile_ind IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'n/a', '#N/A') THEN NULL ELSE household_profile_ind END)), '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim((CASE WHEN household_profile_ind IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'n/a', '#N/A') THEN NULL ELSE household_profile_ind END)), '^([0-9]+)', 1) AS INTEGER) END) IS NULL) AS BIGINT) AS bad, CAST(0 AS BIGINT) AS over_width
FROM subscription_extract
UNION ALL
SELECT 'movies_watched' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE (CASE WHEN movies_watched IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'n/a', '#N/A') THEN NULL ELSE movies_watched END) IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE (CASE WHEN movies_watched IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'n/a', '#N/A') THEN NULL ELSE movies_watched END) IS NOT NULL AND (CASE WHEN regexp_full_match(trim((CASE WHEN movies_watched IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'n/a', '#N/A') THEN NULL ELSE movies_watched END)), '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim((CASE WHEN movies_watched IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'n/a', '#N/A') THEN NULL ELSE movies_watched END)), '^([0-9]+)', 1) AS INTEGER) END) IS NULL) AS BIGINT) AS bad, CAST(0 AS BIGINT) AS over_width
FROM subscription_extract
UNION ALL
SELECT 'series_watched' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE (CASE WHEN series_watched IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'n/a', '#N/A') THEN NULL ELSE series_watched END) IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE (CASE WHEN series_watched IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'n/a', '#N/A') THEN NULL ELSE series_watched END) IS NOT NULL AND (CASE WHEN regexp_full_match(trim((CASE WHEN series_watched IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'n/a', '#N/A') THEN NULL ELSE series_watched END)), '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim((CASE WHEN series_watched IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'n/a', '#N/A') THEN NULL ELSE series_watched END)), '^([0-9]+)', 1) AS INTEGER) END) IS NULL) AS BIGINT) AS bad, CAST(0 AS BIGINT) AS over_width
FROM subscription_extract
