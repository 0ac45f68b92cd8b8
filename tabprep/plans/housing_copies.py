"""Copies of the housing snapshot for other tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabprep.plans.housing_snapshot import HOUSING_TABLES, housing_snapshot
from tabprep.sources.csv_copy import csv_copy
from tabprep.sources.tables import table_file


def snapshot_csv_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot as loaded from its CSV copy, which is written when there is none of these tables yet."""
    inputs = [table_file(data_dir, t) for t in HOUSING_TABLES]
    return csv_copy(spark, "housing_snapshot", inputs, lambda: housing_snapshot(spark, data_dir), key="id")
