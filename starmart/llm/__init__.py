"""Text preprocessing for LLM training: archiving, filtering, deduplication, search, tokenization and packing.

Nothing else in the library depends on this subpackage.
"""
