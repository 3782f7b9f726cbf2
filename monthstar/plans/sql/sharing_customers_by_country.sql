WITH {{deliveries}},
{{ingest}},
{{layers}}
SELECT c.country, CAST(count(DISTINCT u.customer_id) AS BIGINT) AS sharing_customers,
  CAST(count(*) AS BIGINT) AS sharing_rows
FROM mart_usage u JOIN current_customer c ON u.customer_id = c.customer_id WHERE u.active_profiles > u.household_profile_ind GROUP BY c.country
