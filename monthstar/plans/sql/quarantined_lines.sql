WITH {{deliveries}},
{{ingest}},
{{layers}}
SELECT e.source_path, r.month, e.user_id, e.subscription_type, e.monthly_revenue, e.join_date, e.last_payment_date, e.country, e.age, e.gender, e.device, e.plan_duration, e.active_profiles, e.household_profile_ind, e.movies_watched, e.series_watched
FROM subscription_extract e JOIN rejected r ON e.source_path = r.path
