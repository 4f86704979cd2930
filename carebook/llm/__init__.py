"""Operators that prepare a text corpus for language-model training.

Each module holds one operator over a ``documents``-like table (``doc_id``,
``text``, ``lang``, ``source``) or ``conversations``, plus a small function of
``(spark, folder)`` that applies it to the tables in a folder.
"""
