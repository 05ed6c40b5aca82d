"""Structured Streaming versions of note redaction and file ingest."""
