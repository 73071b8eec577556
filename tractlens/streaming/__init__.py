"""Structured Streaming versions of the loan ingest and the delinquency reshape."""
