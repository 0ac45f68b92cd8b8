"""CSV copies that load as the very table they were written from.

Plain CSV can't tell null from empty text, and line breaks inside a text keep a file from being read in
parts.  So text is written with escapes that many databases use as well: ``\\N`` for
null, and ``\\n``, ``\\r``, ``\\0`` and ``\\\\`` for line feed, carriage return, zero character and backslash.  Missing numbers and dates are
empty fields.  Types and column roles, such as the key, lie beside the data in a folder of their own.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabprep.functions.columns import qcol, set_key
from tabprep.session import is_complete, table_path, usable_path

# Written text and what it stands for; the backslash itself comes first when writing.
ESCAPES = {"\\\\": "\\", "\\n": "\n", "\\r": "\r", "\\0": "\0"}
NULL = "\\N"
OPTIONS = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
PLAIN = (T.NumericType, T.BooleanType, T.DateType, T.TimestampNTZType)


def _written(column: Column, kind: T.DataType) -> Column:
    if isinstance(kind, T.StringType):
        for escaped, plain in ESCAPES.items():
            column = F.replace(column, F.lit(plain), F.lit(escaped))
        return F.coalesce(column, F.lit(NULL))
    if not isinstance(kind, PLAIN):
        raise TypeError(f"{kind.simpleString()} has no lossless text form here")
    return F.coalesce(column.cast("string"), F.lit(""))


def _read(text: Column, kind: T.DataType) -> Column:
    if not isinstance(kind, T.StringType):
        return F.when(text != "", text).cast(kind)

    def unescape(part: Column) -> Column:
        for escaped, plain in list(ESCAPES.items())[1:]:
            part = F.replace(part, F.lit(escaped), F.lit(plain))
        return part

    # Pairs of backslashes are taken out first, so an escaped one before an "n" isn't read as a line feed.
    parts = F.transform(F.split(text, r"\\\\"), unescape)
    return F.when(text == NULL, F.lit(None)).when(F.contains(text, F.lit("\\")), F.array_join(parts, "\\")).otherwise(text)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with a header under ``path``, and its types under ``<path>-types``."""
    spark = df.sparkSession
    types = usable_path(spark, f"{path}-types")
    if not is_complete(spark, types):
        spark.createDataFrame([(df.schema.json(),)], "types string").coalesce(1).write.text(types)
    text = df.select(*[_written(qcol(f.name), f.dataType).alias(f.name) for f in df.schema.fields])
    text.write.options(**OPTIONS, quoteAll=True, emptyValue="").csv(path)


def read_csv_copy(spark: SparkSession, path: str) -> DataFrame:
    """The table that ``write_csv`` wrote: values, types, column roles."""
    types = T.StructType.fromJson(json.loads(spark.read.text(usable_path(spark, f"{path}-types")).first()[0]))
    names = T.StructType([T.StructField(f.name, T.StringType()) for f in types.fields])
    # Nulls have been written as text, so the reader must not make any; no field is a lone backslash.
    text = spark.read.schema(names).options(**OPTIONS, nullValue="\\", emptyValue="", mode="FAILFAST").csv(path)
    return text.select(*[_read(qcol(f.name), f.dataType).alias(f.name, metadata=f.metadata) for f in types.fields])


def csv_copy(spark: SparkSession, name: str, inputs: Sequence[str], build: Callable[[], DataFrame], key: str | None = None) -> DataFrame:
    """The table ``name`` from its CSV copy, which is written first if there is no complete one of these ``inputs``.

    ``key`` is marked as the key.  Both ways the table is loaded from the CSV alone.
    """
    path = usable_path(spark, table_path(spark, f"{name}_csv", *inputs))
    if not is_complete(spark, path):
        df = build()
        write_csv(set_key(df, key) if key else df, path)
    return read_csv_copy(spark, path)
