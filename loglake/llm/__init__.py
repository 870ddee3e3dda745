"""Training corpus preparation: extraction, filtering, deduplication, search and tokenisation.

Nothing else in the library depends on this package.
"""
