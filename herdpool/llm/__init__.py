"""Prepare text corpora for language-model training: extraction, filtering, deduplication, tokenization and search.

Operators read only the columns listed in their docstrings, so other columns may have any name. Operators that filter
or rewrite documents preserve the input columns. Nothing else in the library depends on this package.
"""
