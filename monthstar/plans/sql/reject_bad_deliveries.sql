WITH {{deliveries}},
{{ingest}},
{{layers}}
SELECT path, month, bad_value_rows, over_width_rows, duplicate_user_ids FROM rejected
