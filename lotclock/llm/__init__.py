"""Operators that turn a corpus of documents into training data for language models.

They take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Nothing else in the
library depends on this package.
"""
