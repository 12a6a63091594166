"""Operators that prepare text and vector corpora for training language models.

Each module holds one operator with its own interface over any DataFrame with the named columns,
and ``jobs`` applies the operators to the tables of a corpus folder.
"""
