"""Readers and writers: Parquet tables, feed payloads, JSON snapshots, CSV results."""
