"""Preparing text for language-model training: deduplication, filtering, counting and mixing of documents."""
