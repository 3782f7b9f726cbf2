WITH {{deliveries}},
{{ingest}},
{{layers}}
SELECT user_id, subscription_type, monthly_revenue, join_date, last_payment_date, country, age, gender, device, plan_duration, active_profiles, household_profile_ind, movies_watched, series_watched, record_date FROM landing
