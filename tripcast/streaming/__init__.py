"""Incremental ingest of the weather landing folder."""
