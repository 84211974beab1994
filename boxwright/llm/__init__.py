"""Operators for preparing large text corpora: mixing, near-duplicates, packing,
licence and secret scans, quality rules, language, tokens and vector search."""
