"""Source round trips: CSV written by Spark reads back equal; the cached
acquire reads the source once, writes the copy and then reuses it."""

import tempfile

from tabprep.sources.files import acquire_cached, read_csv
from tabprep.sources.tables import SCHEMAS, read_table


def test_csv_round_trip(spark, sf):
    src = read_table(spark, sf, "mall_customers")
    d = tempfile.mkdtemp(prefix="run-csv-", dir="/tmp")
    src.write.option("header", True).option("ignoreLeadingWhiteSpace", False) \
        .option("ignoreTrailingWhiteSpace", False).csv(f"{d}/shoppers")
    back = read_csv(spark, f"{d}/shoppers", schema=SCHEMAS["mall_customers"])
    assert sorted(back.collect()) == sorted(src.collect())
    inferred = read_csv(spark, f"{d}/shoppers")
    assert inferred.count() == src.count() and inferred.columns == src.columns


def test_cached_acquire_hit_and_miss(spark, sf):
    d = tempfile.mkdtemp(prefix="run-cache-", dir="/tmp")
    calls = []

    def load():
        calls.append(1)
        return read_table(spark, sf, "passengers")

    first = acquire_cached(spark, f"{d}/copy", load, SCHEMAS["passengers"])
    second = acquire_cached(spark, f"{d}/copy", load, SCHEMAS["passengers"])
    assert len(calls) == 1
    assert first.schema == second.schema
    assert sorted(first.collect()) == sorted(second.collect())
