"""Text corpus preprocessing for language-model training: extraction, filtering, deduplication and encoding.

This package uses the library's general helpers; nothing else in the library depends on it.
"""
