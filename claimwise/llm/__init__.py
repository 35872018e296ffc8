"""Operators for building language-model training data: deduplication, search, mixing, archives, tokens.

Each module holds one operator on DataFrames; ``queries`` applies them to
the tables ``documents``, ``embeddings`` and ``pages`` of a folder.
"""
