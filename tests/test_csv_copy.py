"""CSV copies load as the table they were written from.

The texts are made up to be awkward.
"""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tabprep.functions.columns import field_role
from tabprep.plans import housing_copies
from tabprep.plans.housing_snapshot import housing_snapshot
from tabprep.session import table_path
from tabprep.sources.csv_copy import csv_copy, read_csv_copy, write_csv

TEXTS = [None, "", " ", "  a b\t", "0100", "010C", 'say "hi"', '"', '""', "a,b", ",", "\\", "\\\\n", "\\N", "\\n", "back\\", 'x\\"', "line\nbreak",
         "\r\n", "\0", "é ü\U0001f600", "null", "NaN", "#x", "'", "\x01", "\\\n\\"]


def test_every_value_returns_as_it_was(spark, tmp_path):
    numbers = [None, 0.1, 1e300, -0.0, math.inf, 5e-324, 123456789.123456789, 1 / 3]
    rows = [(i, t, numbers[i % 8], None if i % 3 else i - 5, dt.date(2017, 1, 1 + i) if i % 4 else None, None if i % 2 else True,
             dt.datetime(2017, 1, 1, 2, 3, 4, i)) for i, t in enumerate(TEXTS)]
    schema = "id long, `a \"text\", b` string, x double, n int, d date, b boolean, at timestamp_ntz"
    df = spark.createDataFrame(rows, schema).repartition(3)
    for number in range(2):
        write_csv(df, f"{tmp_path}/{number}")
        df = read_csv_copy(spark, f"{tmp_path}/{number}")
        assert [tuple(r) for r in df.orderBy("id").collect()] == rows
    assert [f.dataType.simpleString() for f in df.schema] == ["bigint", "string", "double", "int", "date", "boolean", "timestamp_ntz"]
    one = spark.createDataFrame([(t,) for t in TEXTS], "t string")
    write_csv(one, f"{tmp_path}/one")
    assert sorted(map(repr, read_csv_copy(spark, f"{tmp_path}/one").collect())) == sorted(map(repr, one.collect()))
    with pytest.raises(TypeError):
        write_csv(spark.range(1).select(F.array("id").alias("a")), f"{tmp_path}/array")


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_snapshot_copy_equals_the_snapshot(spark, data_root, folder):
    snap = housing_snapshot(spark, f"{data_root}/{folder}")
    copy = housing_copies.snapshot_csv_copy(spark, f"{data_root}/{folder}")
    assert [(f.name, f.dataType) for f in copy.schema] == [(f.name, f.dataType) for f in snap.schema]
    assert copy.count() == snap.count() and copy.exceptAll(snap).isEmpty()
    assert field_role(copy, "id") == "key"


def test_partial_copy_is_never_loaded(spark, tmp_path):
    source = f"{tmp_path}/in"
    spark.range(5).write.parquet(source)
    path = table_path(spark, "cut_short_csv", source)
    spark.range(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").csv(path)
    built = []
    for _ in range(2):
        copy = csv_copy(spark, "cut_short", [source], lambda: built.append(1) or spark.read.parquet(source))
        assert copy.count() == 5
    spark.range(5, 7).write.mode("append").parquet(source)
    assert csv_copy(spark, "cut_short", [source], lambda: spark.read.parquet(source)).count() == 7
    assert len(built) == 1
