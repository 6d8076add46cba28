"""Operators for preparing text corpora: tokenising, scoring, filtering, de-duplicating and packing.

Every operator takes a DataFrame and returns one; the functions of
``(spark, folder)`` apply it to the landed ``documents`` or ``embeddings``
table.  Nothing else in the library imports this package.
"""
