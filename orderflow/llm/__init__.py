"""Preparation of text corpora for training language models.

Each module holds one operator with a general interface and the job of
``(spark, data_dir)`` that applies it to a whole table.
"""
