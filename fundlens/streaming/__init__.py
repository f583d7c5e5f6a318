"""Incremental ingestion of raw files as they arrive."""
