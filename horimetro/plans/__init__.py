"""End-to-end jobs: ingestion, dashboard, report, explorer and the ready-to-run jobs over raw tables."""
