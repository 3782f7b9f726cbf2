WITH {{deliveries}},
{{ingest}},
{{layers}}
SELECT * FROM conformed_customer
