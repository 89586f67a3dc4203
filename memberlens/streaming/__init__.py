"""Structured Streaming versions of the ingest, posting and loading jobs."""
