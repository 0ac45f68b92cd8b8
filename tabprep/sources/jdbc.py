"""Relational database sources over JDBC.

Three read shapes: a whole table, a table split into parallel range reads on
a numeric column (one task per range, so a large table is not pulled through
one connection), and a query pushed down to the database.  Credentials and
driver class are passed as options; nothing is read from the environment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabprep.sources.tables import SCHEMAS


def _reader(spark: SparkSession, url: str, options: dict | None):
    r = spark.read.format("jdbc").option("url", url)
    for k, v in (options or {}).items():
        r = r.option(k, v)
    return r


def read_table(spark: SparkSession, url: str, table: str, options: dict | None = None,
               fetch_size: int = 10_000) -> DataFrame:
    """The whole table in one read."""
    return _reader(spark, url, options).option("dbtable", table).option("fetchsize", fetch_size).load()


def read_table_partitioned(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
                           partitions: int, options: dict | None = None, fetch_size: int = 10_000) -> DataFrame:
    """The table as ``partitions`` parallel range reads on numeric ``column``
    (``lower``/``upper`` only set the stride; rows outside are still read)."""
    return (
        _reader(spark, url, options).option("dbtable", table).option("partitionColumn", column)
        .option("lowerBound", lower).option("upperBound", upper).option("numPartitions", partitions)
        .option("fetchsize", fetch_size).load()
    )


def read_query(spark: SparkSession, url: str, query: str, options: dict | None = None) -> DataFrame:
    """Rows of ``query``, evaluated by the database (filters and joins stay there)."""
    return _reader(spark, url, options).option("query", query).load()


def key_range(spark: SparkSession, url: str, table: str, column: str, options: dict | None = None) -> tuple[int, int]:
    """Minimum and maximum of ``column``, computed in the database."""
    row = read_query(spark, url, f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}", options).first()
    return int(row[0] or 0), int(row[1] or 0)


def acquire_source_tables(spark: SparkSession, url: str, names: list[str], key_columns: dict[str, str] | None = None,
                          partitions: int = 64, options: dict | None = None) -> dict[str, DataFrame]:
    """Read the named source tables; tables with a key column in
    ``key_columns`` are read as parallel range reads over the key's range.
    Columns are cast to the declared schema when one is known."""
    out = {}
    for name in names:
        key = (key_columns or {}).get(name)
        if key:
            lo, hi = key_range(spark, url, name, key, options)
            df = read_table_partitioned(spark, url, name, key, lo, hi + 1, partitions, options)
        else:
            df = read_table(spark, url, name, options)
        schema = SCHEMAS.get(name)
        if schema is not None:
            df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
        out[name] = df
    return out
