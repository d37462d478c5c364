"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general DataFrame interface and, below it, the
job that applies the operator to the tables of a corpus folder (``documents``,
``pages``, ``embeddings``, ``benchmark``, ``labels``).
"""
