"""Operators that turn a corpus of documents into training data for language models.

Each operator takes a DataFrame with ``doc_id`` and ``text`` and ignores any other columns, which
prevents column name collisions. Null text is treated as empty, and empty input produces an empty
result with the usual schema. Nothing else in the library depends on this package.
"""
