"""Preparation of text corpora for language-model training: deduplication, filters, scoring, search and packing."""
