"""End-to-end jobs over the housing, shopper, passenger and flower tables.

Every job is a function ``(spark, data_dir) -> DataFrame`` that reads the
source tables under ``data_dir`` and returns its result lazily.
"""
