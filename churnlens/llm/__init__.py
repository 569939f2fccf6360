"""Operators for preparing text corpora: counting, scanning, deduplicating, scoring, mixing.

Each module holds one operator with its general functions and one function
of ``(spark, data_dir)`` that applies it to the ``documents`` table of a folder.
"""
