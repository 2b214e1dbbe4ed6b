"""Corpus operators for language-model training data: scoring, archives, deduplication, packing."""
