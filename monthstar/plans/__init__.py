"""Jobs built from operators: ingest, staging, the warehouse, reports, checks, the monthly load."""
