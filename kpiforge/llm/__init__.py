"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface on DataFrames and one query of
``(spark, folder)`` that applies it to a whole table. Nothing else in the library
depends on this subpackage.
"""
