"""Preparation of language-model training data: text filtering, deduplication, packing and search."""
