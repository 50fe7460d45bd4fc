"""Structured Streaming jobs over the feed topics: publish, route and upsert."""
