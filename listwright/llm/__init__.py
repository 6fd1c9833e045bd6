"""Text preprocessing for language model training: filtering, deduplication, scoring, tokenization and packing."""
