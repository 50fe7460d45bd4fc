"""Reusable DataFrame operators: keyed first/last rows, ordered ids, upserts, histograms, graph traversal."""
