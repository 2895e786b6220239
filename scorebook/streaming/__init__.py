"""Continuous ingest, per-consumer feeds over the raw table, and the incremental refresh."""
