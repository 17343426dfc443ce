"""Operators that prepare a text corpus for training language models.

Each module implements one operator, `queries` applies them to a dataset, and `support` contains
shared helpers. Nothing else in the library depends on this package.

Documents are DataFrames with an integer `doc_id` column and a `text` column. Operators read only
their documented columns, so there are no restrictions on the names of other columns.
"""
