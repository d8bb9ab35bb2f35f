"""Operators that turn crawled text into training data for language models.

This package builds on casario's shared helpers; nothing else in casario depends on it.

Document operators take a DataFrame with an integer `doc_id` and a `text` column. IDs may be null or
non-unique: a *document* is identified by its ID and text, so rows that match on both count as one.
"""
