"""Text and embedding preprocessing for language models: filtering, deduplication and tokenization.

Nothing else in the library imports this package.
"""
