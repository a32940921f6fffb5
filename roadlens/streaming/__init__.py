"""Structured Streaming forms of the ingest and of the kept-current marts."""
