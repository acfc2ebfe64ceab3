"""Preparing text corpora for language-model training, on Spark.

Each module holds one operator over a ``documents`` frame (``doc_id``,
``text``) or an ``embeddings`` frame. Operators read only the columns they
name, so further columns never clash, treat NULL text as empty, give every
input row its own result row, and return an empty frame for an empty one.
"""
