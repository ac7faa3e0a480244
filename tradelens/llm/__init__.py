"""Preparation of text corpora for language-model training: de-duplication, filtering, mixing and sharding."""
