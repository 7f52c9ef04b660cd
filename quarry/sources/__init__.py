"""Readers, validating ingest and writers."""
