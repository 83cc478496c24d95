"""Operators for preparing language-model training data on Spark.

Each module holds one operator with its own general interface and the job
that applies it to the ``documents``, ``pages`` or ``embeddings`` table of a
folder. Nothing else in the library imports this package.
"""
