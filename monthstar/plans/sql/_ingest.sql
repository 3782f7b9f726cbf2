lines AS (
  SELECT e.source_path, c.month, c.feed, c.run_date,
    CASE WHEN user_id IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'n/a', '#N/A') THEN NULL ELSE user_id END AS user_id,
    CASE WHEN subscription_type IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'n/a', '#N/A') THEN NULL ELSE subscription_type END AS subscription_type,
    CASE WHEN monthly_revenue IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'n/a', '#N/A') THEN NULL ELSE monthly_revenue END AS monthly_revenue,
    CASE WHEN join_date IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'n/a', '#N/A') THEN NULL ELSE join_date END AS join_date,
    CASE WHEN last_payment_date IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'n/a', '#N/A') THEN NULL ELSE last_payment_date END AS last_payment_date,
    CASE WHEN country IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'n/a', '#N/A') THEN NULL ELSE country END AS country,
    CASE WHEN age IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'n/a', '#N/A') THEN NULL ELSE age END AS age,
    CASE WHEN gender IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'n/a', '#N/A') THEN NULL ELSE gender END AS gender,
    CASE WHEN device IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'n/a', '#N/A') THEN NULL ELSE device END AS device,
    CASE WHEN plan_duration IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'n/a', '#N/A') THEN NULL ELSE plan_duration END AS plan_duration,
    CASE WHEN active_profiles IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'n/a', '#N/A') THEN NULL ELSE active_profiles END AS active_profiles,
    CASE WHEN household_profile_ind IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'n/a', '#N/A') THEN NULL ELSE household_profile_ind END AS household_profile_ind,
    CASE WHEN movies_watched IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'n/a', '#N/A') THEN NULL ELSE movies_watched END AS movies_watched,
    CASE WHEN series_watched IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'n/a', '#N/A') THEN NULL ELSE series_watched END AS series_watched
  FROM subscription_extract e JOIN chosen c ON e.source_path = c.path
),
keyed AS (
  SELECT * FROM lines WHERE user_id IS NOT NULL
),
typed AS (
  SELECT source_path, month, feed, run_date,
    CASE WHEN regexp_full_match(trim(user_id), '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(user_id), '^([0-9]+)', 1) AS BIGINT) END AS user_id,
    subscription_type AS subscription_type,
    CASE WHEN regexp_full_match(trim(monthly_revenue), '[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(trim(monthly_revenue) AS DECIMAL(10,2)) END AS monthly_revenue,
    CASE WHEN regexp_full_match(trim(join_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN CAST(try_strptime(trim(join_date), '%d.%m.%Y') AS DATE) END AS join_date,
    CASE WHEN regexp_full_match(trim(last_payment_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN CAST(try_strptime(trim(last_payment_date), '%d.%m.%Y') AS DATE) END AS last_payment_date,
    country AS country,
    CASE WHEN regexp_full_match(trim(age), '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(age), '^([0-9]+)', 1) AS INTEGER) END AS age,
    gender AS gender,
    device AS device,
    plan_duration AS plan_duration,
    CASE WHEN regexp_full_match(trim(active_profiles), '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(active_profiles), '^([0-9]+)', 1) AS INTEGER) END AS active_profiles,
    CASE WHEN regexp_full_match(trim(household_profile_ind), '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(household_profile_ind), '^([0-9]+)', 1) AS INTEGER) END AS household_profile_ind,
    CASE WHEN regexp_full_match(trim(movies_watched), '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(movies_watched), '^([0-9]+)', 1) AS INTEGER) END AS movies_watched,
    CASE WHEN regexp_full_match(trim(series_watched), '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(series_watched), '^([0-9]+)', 1) AS INTEGER) END AS series_watched,
    ((user_id IS NOT NULL AND (CASE WHEN regexp_full_match(trim(user_id), '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(user_id), '^([0-9]+)', 1) AS BIGINT) END) IS NULL) OR (monthly_revenue IS NOT NULL AND (CASE WHEN regexp_full_match(trim(monthly_revenue), '[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(trim(monthly_revenue) AS DECIMAL(10,2)) END) IS NULL) OR (join_date IS NOT NULL AND (CASE WHEN regexp_full_match(trim(join_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN CAST(try_strptime(trim(join_date), '%d.%m.%Y') AS DATE) END) IS NULL) OR (last_payment_date IS NOT NULL AND (CASE WHEN regexp_full_match(trim(last_payment_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN CAST(try_strptime(trim(last_payment_date), '%d.%m.%Y') AS DATE) END) IS NULL) OR (age IS NOT NULL AND (CASE WHEN regexp_full_match(trim(age), '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(age), '^([0-9]+)', 1) AS INTEGER) END) IS NULL) OR (active_profiles IS NOT NULL AND (CASE WHEN regexp_full_match(trim(active_profiles), '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(active_profiles), '^([0-9]+)', 1) AS INTEGER) END) IS NULL) OR (household_profile_ind IS NOT NULL AND (CASE WHEN regexp_full_match(trim(household_profile_ind), '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(household_profile_ind), '^([0-9]+)', 1) AS INTEGER) END) IS NULL) OR (movies_watched IS NOT NULL AND (CASE WHEN regexp_full_match(trim(movies_watched), '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(movies_watched), '^([0-9]+)', 1) AS INTEGER) END) IS NULL) OR (series_watched IS NOT NULL AND (CASE WHEN regexp_full_match(trim(series_watched), '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(series_watched), '^([0-9]+)', 1) AS INTEGER) END) IS NULL)) AS bad_value,
    (coalesce(length(subscription_type) > 20, false) OR coalesce(length(country) > 50, false) OR coalesce(length(gender) > 10, false) OR coalesce(length(device) > 20, false) OR coalesce(length(plan_duration) > 20, false)) AS over_width
  FROM keyed
),
dup_ids AS (
  SELECT source_path, month, count(DISTINCT user_id) AS duplicate_user_ids
  FROM (SELECT source_path, month, user_id, count(*) OVER (PARTITION BY month, user_id) AS n
        FROM typed WHERE user_id IS NOT NULL)
  WHERE n > 1 GROUP BY source_path, month
),
defects AS (
  SELECT t.source_path AS path, t.month,
    CAST(count(*) FILTER (WHERE bad_value) AS BIGINT) AS bad_value_rows,
    CAST(count(*) FILTER (WHERE over_width) AS BIGINT) AS over_width_rows,
    CAST(coalesce(max(d.duplicate_user_ids), 0) AS BIGINT) AS duplicate_user_ids
  FROM typed t LEFT JOIN dup_ids d ON t.source_path = d.source_path
  GROUP BY t.source_path, t.month
),
rejected AS (
  SELECT * FROM defects WHERE bad_value_rows > 0 OR over_width_rows > 0 OR duplicate_user_ids > 0
),
landing AS (
  SELECT user_id, subscription_type, monthly_revenue, join_date, last_payment_date, country, age, gender, device, plan_duration, active_profiles, household_profile_ind, movies_watched, series_watched, run_date AS record_date
  FROM typed WHERE source_path NOT IN (SELECT path FROM rejected)
)
