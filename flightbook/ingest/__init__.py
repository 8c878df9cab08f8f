"""Ingest CSV exports into raw string tables and typed staging, with line count reconciliation."""
