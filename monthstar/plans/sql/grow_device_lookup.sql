WITH {{deliveries}},
{{ingest}},
{{layers}}
SELECT device_key, device, first_month FROM device_lookup
