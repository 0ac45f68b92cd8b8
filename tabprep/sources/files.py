"""File sources: CSV with a header, and a cached acquire that prefers a
previously written copy over the original source."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tabprep.session import is_complete, usable_path


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, key: str | None = None) -> DataFrame:
    """CSV with a header row; an empty field is missing.  Pass ``schema`` to
    skip inference (recommended at scale).  With ``key`` the first column is
    renamed to it (a leading unnamed index column)."""
    r = spark.read.option("header", True).option("escape", '"')
    r = r.schema(schema) if schema is not None else r.option("inferSchema", True)
    df = r.csv(path)
    if key is not None:
        df = df.withColumnRenamed(df.columns[0], key)
    return df


def acquire_cached(spark: SparkSession, cache_path: str, load: Callable[[], DataFrame],
                   schema: T.StructType | None = None, write_through: bool = True) -> DataFrame:
    """Read the Parquet copy at ``cache_path`` when it is complete; otherwise
    call ``load()``, write the copy (if ``write_through``) and read it back, so
    both paths return the same schema."""
    def read():
        r = spark.read
        if schema is not None:
            r = r.schema(schema)
        return r.parquet(cache_path)

    cache_path = usable_path(spark, cache_path)
    if is_complete(spark, cache_path):
        return read()
    df = load()
    if not write_through:
        return df
    df.write.mode("errorifexists").parquet(cache_path)
    return read()
