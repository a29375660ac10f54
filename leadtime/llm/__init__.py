"""Preparation of text corpora for training language models.

Each module holds one operator with its general interface (``DataFrame`` in, ``DataFrame``
out) and the job that applies it to a whole source table.  Operators select the columns
they need, so other columns of a table never clash with their own.
"""
