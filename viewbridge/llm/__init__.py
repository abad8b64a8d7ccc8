"""Preparing text corpora for language-model training: dedup, filters, packing, storage and search."""
