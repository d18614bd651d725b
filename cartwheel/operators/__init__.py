"""DataFrame -> DataFrame operators: feed checks, ingest merges and reports."""
