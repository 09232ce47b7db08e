"""Jobs composed from the operators: normalize, enrich, ingest, curate, reports."""
