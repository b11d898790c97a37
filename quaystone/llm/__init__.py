"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents.  Nothing outside
this package imports it.
"""
