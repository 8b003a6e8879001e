"""End-to-end jobs: loads, refreshes, ingest, snapshot views and analytics."""
