"""Text-corpus preparation for language-model training: filtering, deduplication, mixing, packing and search."""
