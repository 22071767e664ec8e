"""Incremental refresh of the batch jobs with Structured Streaming."""
