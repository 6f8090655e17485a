"""Operators that prepare text corpora for training language models.

Each module holds one operator and the query that applies it to the stored tables
(``documents``, ``pages``, ``conversations``, ``labels``). Nothing else in the library
imports this package.
"""
