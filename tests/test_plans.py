"""Physical-plan checks: no Python in the hot path, lookups broadcast,
literal filters pushed into the scan, no window over a hot key."""

import contextlib
import io

from pyspark.sql import functions as F

from tabprep.operators import clean
from tabprep.plans import housing_snapshot
from tabprep.sources.tables import read_table


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_snapshot_plan_broadcasts_lookups_and_has_no_python(spark, sf):
    p = plan(housing_snapshot.build_snapshot(spark, sf))
    assert p.count("BroadcastHashJoin LeftOuter") == 7
    assert "Window" not in p
    assert "Python" not in p and "ArrowEval" not in p
    assert "IsNotNull(latitude)" in p and "IsNotNull(longitude)" in p


def test_latest_records_use_aggregate_not_window(spark, sf):
    p = plan(housing_snapshot.latest_sale_records(read_table(spark, sf, "predictions_2017")))
    assert "Window" not in p and "HashAggregate" in p
    assert "ReadSchema: struct<id:bigint,parcelid:bigint,logerror:double,transactiondate:date>" in p


def test_outlier_fences_are_pushed_to_the_scan(spark, sf):
    props = read_table(spark, sf, "properties_2017")
    kept = clean.remove_outliers(props, ["bedroomcnt"]).select("parcelid")
    p = plan(kept)
    assert "GreaterThan(bedroomcnt," in p and "LessThan(bedroomcnt," in p
    assert "ReadSchema: struct<parcelid:bigint,bedroomcnt:double>" in p
    shoppers = read_table(spark, sf, "mall_customers")
    p = plan(clean.remove_outliers(shoppers, ["age"]))
    assert "GreaterThan(age," in p and "LessThan(age," in p


def test_profiles_do_not_grow_jobs_with_columns(spark, sf):
    from tabprep.operators.profile import nulls_by_col

    props = read_table(spark, sf, "properties_2017")
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        nulls_by_col(props).explain()
    assert buf.getvalue().count("FileScan parquet") == 1
    assert "Python" not in plan(props.select(F.col("parcelid")))
