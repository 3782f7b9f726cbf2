staged_customer AS (
  SELECT user_id AS customer_id, coalesce(country, 'N/D') AS country, coalesce(gender, 'N/D') AS gender,
    CAST(year(record_date) - coalesce(age, 0) AS INTEGER) AS birth_year,
    coalesce(join_date, DATE '1900-01-01') AS join_date, record_date
  FROM landing
),
staged_subscription AS (
  SELECT user_id AS customer_id, coalesce(plan_duration, 'N/D') AS plan_duration,
    coalesce(subscription_type, 'N/D') AS subscription_type,
    coalesce(join_date, DATE '1900-01-01') AS join_date, coalesce(device, 'N/D') AS device, record_date
  FROM landing
),
staged_usage AS (
  SELECT user_id AS customer_id, coalesce(monthly_revenue, 0)::DECIMAL(10,2) AS monthly_revenue,
    coalesce(active_profiles, 0) AS active_profiles, coalesce(household_profile_ind, 0) AS household_profile_ind,
    coalesce(movies_watched, 0) AS movies_watched, coalesce(series_watched, 0) AS series_watched,
    coalesce(last_payment_date, DATE '1900-01-01') AS last_payment_date, record_date
  FROM landing
),
plan_lookup AS (
  SELECT CAST(row_number() OVER (ORDER BY first_month, subscription_type) AS INTEGER) AS plan_key, subscription_type, first_month
  FROM (SELECT subscription_type, CAST(min(date_trunc('month', record_date)) AS DATE) AS first_month
        FROM landing WHERE subscription_type IS NOT NULL GROUP BY subscription_type)
),
device_lookup AS (
  SELECT CAST(row_number() OVER (ORDER BY first_month, device) AS INTEGER) AS device_key, device, first_month
  FROM (SELECT device, CAST(min(date_trunc('month', record_date)) AS DATE) AS first_month
        FROM landing WHERE device IS NOT NULL GROUP BY device)
),
customer_marks AS (
  SELECT *, lag(country) OVER w AS p_country, lag(gender) OVER w AS p_gender,
    lag(birth_year) OVER w AS p_birth_year, lag(join_date) OVER w AS p_join_date,
    row_number() OVER w AS seq
  FROM staged_customer WINDOW w AS (PARTITION BY customer_id ORDER BY record_date)
),
customer_versions AS (
  SELECT customer_id, country, gender, birth_year, join_date, record_date,
    CASE WHEN seq = 1 THEN join_date ELSE record_date END AS valid_from,
    coalesce(CAST(lead(record_date) OVER w - 1 AS DATE), DATE '9999-12-31') AS valid_to,
    lead(record_date) OVER w IS NULL AS is_current
  FROM customer_marks
  WHERE seq = 1 OR country IS DISTINCT FROM p_country OR gender IS DISTINCT FROM p_gender
     OR birth_year IS DISTINCT FROM p_birth_year OR join_date IS DISTINCT FROM p_join_date
  WINDOW w AS (PARTITION BY customer_id ORDER BY record_date)
),
subscription_marks AS (
  SELECT *, lag(plan_duration) OVER w AS p_plan_duration, lag(subscription_type) OVER w AS p_subscription_type,
    lag(join_date) OVER w AS p_join_date, lag(device) OVER w AS p_device,
    row_number() OVER w AS seq
  FROM staged_subscription WINDOW w AS (PARTITION BY customer_id ORDER BY record_date)
),
subscription_versions AS (
  SELECT customer_id, plan_duration, subscription_type, join_date, device, record_date,
    CASE WHEN seq = 1 THEN join_date ELSE record_date END AS valid_from,
    coalesce(CAST(lead(record_date) OVER w - 1 AS DATE), DATE '9999-12-31') AS valid_to,
    lead(record_date) OVER w IS NULL AS is_current
  FROM subscription_marks
  WHERE seq = 1 OR plan_duration IS DISTINCT FROM p_plan_duration
     OR subscription_type IS DISTINCT FROM p_subscription_type
     OR join_date IS DISTINCT FROM p_join_date OR device IS DISTINCT FROM p_device
  WINDOW w AS (PARTITION BY customer_id ORDER BY record_date)
),
conformed_customer AS (
  SELECT customer_id, country, gender, birth_year, join_date,
    CAST(strftime(join_date, '%Y%m%d') AS INTEGER) AS join_date_key, record_date,
    CAST(strftime(record_date, '%Y%m%d') AS INTEGER) AS record_date_key,
    valid_from, DATE '9999-12-31' AS valid_to
  FROM customer_versions
  WHERE join_date BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'
    AND record_date BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'
),
conformed_subscription AS (
  SELECT v.customer_id, v.plan_duration, v.subscription_type, coalesce(p.plan_key, 0) AS plan_key,
    v.device, coalesce(d.device_key, 0) AS device_key, v.join_date,
    CAST(strftime(v.join_date, '%Y%m%d') AS INTEGER) AS join_date_key, v.record_date,
    CAST(strftime(v.record_date, '%Y%m%d') AS INTEGER) AS record_date_key,
    v.valid_from, DATE '9999-12-31' AS valid_to
  FROM subscription_versions v
  LEFT JOIN plan_lookup p ON v.subscription_type = p.subscription_type AND p.first_month <= date_trunc('month', v.record_date)
  LEFT JOIN device_lookup d ON v.device = d.device AND d.first_month <= date_trunc('month', v.record_date)
  WHERE v.join_date BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'
    AND v.record_date BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'
),
conformed_usage AS (
  SELECT customer_id, monthly_revenue, active_profiles, household_profile_ind, movies_watched, series_watched,
    last_payment_date, CAST(strftime(last_payment_date, '%Y%m%d') AS INTEGER) AS last_payment_date_key,
    record_date, CAST(strftime(record_date, '%Y%m%d') AS INTEGER) AS record_date_key
  FROM staged_usage
  WHERE last_payment_date BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'
    AND record_date BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'
),
mart_customer AS (
  SELECT * EXCLUDE (valid_to),
    coalesce(CAST(lead(valid_from) OVER (PARTITION BY customer_id ORDER BY record_date) - 1 AS DATE), DATE '9999-12-31') AS valid_to
  FROM conformed_customer
),
mart_subscription AS (
  SELECT * EXCLUDE (valid_to),
    coalesce(CAST(lead(valid_from) OVER (PARTITION BY customer_id ORDER BY record_date) - 1 AS DATE), DATE '9999-12-31') AS valid_to
  FROM conformed_subscription
),
mart_usage AS (SELECT * FROM conformed_usage),
current_customer AS (SELECT * FROM mart_customer WHERE valid_to = DATE '9999-12-31'),
current_subscription AS (SELECT * FROM mart_subscription WHERE valid_to = DATE '9999-12-31')
