"""End-to-end reports.

Each report comes in two forms: a ``*_frame`` function over DataFrames (for callers
that already hold the tables, and for tests) and a function of
``(spark, folder)`` that reads the raw tables from ``folder`` and returns the report
as a lazy DataFrame.
"""
