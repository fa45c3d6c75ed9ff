"""Preparation of text corpora for language-model training: archives, cleaning, de-duplication, packing, sharding."""
