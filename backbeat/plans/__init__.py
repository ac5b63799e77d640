"""Jobs and reports built from the operators: loads, migration, enrichment,
ingest and the listening reports."""
