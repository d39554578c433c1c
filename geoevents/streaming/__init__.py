"""Structured Streaming versions of the cleaning, counting and ingest jobs."""
