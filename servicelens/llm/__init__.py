"""Preparation of language-model training data: filtering, deduplication, mixing, tokens, search."""
