"""Readers and writers: source tables, the ratings table, exports and ingest."""
