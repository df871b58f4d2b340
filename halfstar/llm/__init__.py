"""Corpus preparation for language model training: filtering, deduplication, mixing, tokenization and packing."""
