"""Tables that are kept current by small changes.

A table is a folder of parts, each written once and valid from the moment its write has
finished.  A change replaces all rows of some keys; it is written as a part of its own, as large as the change.  Readers
take the base and, for every changed key, the rows of its last change.  Compaction writes what they
see as a new base.  Nothing is overwritten, so a stop at any point leaves the table as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabprep.functions.columns import qcol
from tabprep.operators.relational import broadcast_if_bounded
from tabprep.session import hadoop_path

BASE = "-base"
NUMBER = "_change"
GONE = "_gone"


def finished_parts(spark: SparkSession, table: str) -> dict[str, str]:
    """Name and path of each finished part of a table; none if there is no table yet."""
    pattern, fs = hadoop_path(spark, f"{table}/*/_SUCCESS")
    folders = [f.getPath().getParent() for f in fs.globStatus(pattern) or []]
    return {f.getName().split(".")[0]: f.toString() for f in folders}


def add_part(df: DataFrame, table: str, name: str) -> None:
    """Write ``df`` as part ``name``, unless that part is finished already."""
    if name not in finished_parts(df.sparkSession, table):
        df.write.parquet(f"{table}/{name}.{uuid.uuid4().hex[:8]}")


def read_parts(spark: SparkSession, schema, paths) -> DataFrame:
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def last_change(spark: SparkSession, *tables: str) -> int:
    """Number of the last change that any of the tables holds; 0 for none."""
    return max((int(name.removesuffix(BASE)) for t in tables for name in finished_parts(spark, t)), default=0)


def replace_keys(rows: DataFrame, keys: DataFrame, table: str, number: int) -> None:
    """Change ``number``: the ``keys`` (one column) have the given ``rows`` from now on, and no others."""
    key = keys.columns[0]
    # The keys are the narrow side, so they are the ones held in memory.
    new = keys.hint("shuffle_hash").join(rows.withColumn(GONE, F.lit(False)), key, "left")
    new = new.withColumns({GONE: F.col(GONE).isNull(), NUMBER: F.lit(number).cast("long")})
    add_part(new, table, f"{number:09d}")


def read_change(spark: SparkSession, table: str, schema: T.StructType, number: int) -> DataFrame:
    """The rows that change ``number`` gave its keys."""
    stored = T.StructType([*schema.fields, T.StructField(GONE, T.BooleanType())])
    return read_parts(spark, stored, [finished_parts(spark, table)[f"{number:09d}"]]).where(~F.col(GONE)).drop(GONE)


def _live_parts(spark: SparkSession, table: str) -> tuple[list[str], list[str]]:
    """Paths of the newest base, if there is one, and of the changes after it."""
    parts = finished_parts(spark, table)
    base = max((n for n in parts if n.endswith(BASE)), default=None)
    after = [n for n in parts if not n.endswith(BASE) and (base is None or n > base.removesuffix(BASE))]
    return [parts[base]] if base else [], [parts[n] for n in sorted(after)]


def read_keyed(spark: SparkSession, table: str, schema: T.StructType, key: str) -> DataFrame:
    """The current rows of a table with the columns ``schema``; none if there is no table yet."""
    base, changes = _live_parts(spark, table)
    rows = read_parts(spark, schema, base)
    if not changes:
        return rows
    stored = T.StructType([*schema.fields, T.StructField(GONE, T.BooleanType()), T.StructField(NUMBER, T.LongType())])
    changed = read_parts(spark, stored, changes)
    if len(changes) > 1:
        last = broadcast_if_bounded(changed.groupBy(qcol(key)).agg(F.max(NUMBER).alias(NUMBER)))
        changed = changed.join(last, [key, NUMBER], "left_semi")
    if base:
        rows = rows.join(broadcast_if_bounded(changed.select(key).distinct()), key, "left_anti")
    return rows.unionByName(changed.where(~F.col(GONE)).drop(GONE, NUMBER))


def compact(spark: SparkSession, table: str, schema: T.StructType, key: str) -> None:
    """Write the current rows as a new base, in files of full size.  Without changes since the last one nothing happens."""
    _, changes = _live_parts(spark, table)
    if changes:
        add_part(read_keyed(spark, table, schema, key).hint("rebalance"), table, f"{last_change(spark, table):09d}{BASE}")


def replaced_parts(spark: SparkSession, table: str) -> list[str]:
    """Paths of parts that the newest base has replaced.  They may be removed once no reader that
    began before the compaction is left."""
    base, changes = _live_parts(spark, table)
    return sorted(set(finished_parts(spark, table).values()) - {*base, *changes}) if base else []
