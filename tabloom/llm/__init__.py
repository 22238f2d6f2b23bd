"""Preparing text corpora for language-model training: filtering, duplicate
removal, mixing, token counts, packing, sharding and fingerprints."""
