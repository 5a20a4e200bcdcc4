"""Operators that prepare text corpora for training language models.

Each module holds one operator, which takes DataFrames and returns DataFrames,
and a ``*_job(spark, tables_dir)`` that runs it over a whole input table.
"""
