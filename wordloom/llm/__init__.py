"""Operators that prepare text corpora for training language models.

Each module holds one operator that takes a DataFrame and the name of its
text column; ``jobs`` applies them to a folder of tables.
"""
