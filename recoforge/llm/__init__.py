"""Preparation of language-model training data: deduplication, filtering,
extraction, privacy, scoring, formatting and packing of text collections."""
