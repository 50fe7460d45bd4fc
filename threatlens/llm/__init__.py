"""Preparing text corpora for language-model training.

Token counts, main text of web pages, sequence packing, piece encoding, shards,
exact and near duplicates, language, toxicity and edit fingerprints. Each module
holds one operator on DataFrames; ``queries`` applies them to stored tables.
"""
