WITH {{deliveries}},
{{ingest}},
{{layers}}
SELECT plan_key, subscription_type, first_month FROM plan_lookup
