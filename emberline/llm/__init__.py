"""Operators that prepare text corpora for training language models.

Each module holds one operator: a function that takes a DataFrame of documents
(``doc_id``, ``text`` and whatever else) and returns a DataFrame, plus a thin
job over the tables of a folder. ``bytespans`` and ``bpe`` are shared helpers.
"""
