"""Operators that prepare text and vectors for training language models.

Each module holds one operator with its general interface and a query function
``(spark, source_dir)`` that applies it to a whole table.
"""
