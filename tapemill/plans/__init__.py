"""Predefined jobs over a data directory. Each plan takes ``(spark, data_dir)`` and returns a DataFrame.

Plans only connect tables to library functions. Plans that write output accept an ``out_dir``, which defaults to a
scratch directory that lasts for the lifetime of the Spark application. Where a plan can be expressed in SQL, a
DuckDB reference query is defined next to it as ``<PLAN>_SQL``, and the tests check the plan against that query.
"""
