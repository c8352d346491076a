"""Corpus preparation for language-model training: cleaning, deduplication, filtering, tokenizing and scoring."""
