"""Preparation of language-model training data: tokens, near-duplicates, quality, packing, search."""
