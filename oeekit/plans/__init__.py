"""Multi-step jobs built from the operators: report ingest, manual-entry storage, the
dashboard refresh, the period report, and the table-folder entry points."""
