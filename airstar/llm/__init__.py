"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents. Operators take the names of the id and
text columns, read only the columns they need and return their own, so extra columns in the input
never clash with theirs.
"""
