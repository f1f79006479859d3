"""Preparing documents and web pages for language-model training: mixing,
deduplication, filtering, classification, sharding and packing."""
