"""Text corpus preparation for LLM training: filtering, deduplication, tokenization, sequence packing and search.

The warehouse does not depend on this package.
"""
