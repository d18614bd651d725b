"""Readers and writers: stored tables, the raw feed, JSON encoding and export."""
