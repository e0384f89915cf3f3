"""Structured Streaming forms of the counting jobs and the run-log ingest."""
