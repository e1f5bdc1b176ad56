"""Preparation of text corpora for language-model training: duplicates, secrets, languages, tokens and packing."""
