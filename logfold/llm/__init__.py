"""Operators for preparing text corpora for language-model training.

Each module holds one operator with a general interface (DataFrames in and
out) and one named query ``(spark, data_dir) -> DataFrame`` that applies it to
a whole table. Nothing outside this subpackage imports it.
"""
