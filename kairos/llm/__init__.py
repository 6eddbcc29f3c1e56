"""Preparing text corpora for language-model training.

Each module holds one operator that works on any table of documents, and a
query that applies it to the landed ``documents``, ``benchmark`` or ``pages``
table. Nothing else in the library imports this package.
"""
