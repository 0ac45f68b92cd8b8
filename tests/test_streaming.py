"""Streaming maintenance of the sale tables: the result equals a rebuild,
whatever is repeated, late or cut short."""

import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabprep.operators.relational import broadcast_if_bounded
from tabprep.plans.housing_snapshot import SALE_CUTOFF, build_snapshot, latest_sale_records, read_lookups, snapshot_from_records
from tabprep.session import session_settings, work_dir
from tabprep.sources.tables import read_table
from tabprep.streaming import keyed, sales


def same(a, b):
    rows = [sorted(map(tuple, x.select(*a.columns).collect()), key=repr) for x in (a, b)]
    assert rows[0] == rows[1]


@pytest.fixture
def sf(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture
def folder(spark):
    return f"{work_dir(spark)}/streaming-{uuid.uuid4().hex}"


@pytest.fixture
def feed(spark, sf, folder):
    """The sale feed in three deliveries, the third of which repeats part of the first."""
    p = spark.read.parquet(f"{sf}/predictions_2017.parquet")
    parts = [p.where("id % 3 = 0"), p.where("id % 3 = 1"), p.where("id % 3 = 2 or id % 9 = 0")]

    def land(i):
        parts[i].coalesce(1).write.parquet(f"{folder}/landing/{i}")

    return land


def stopped(*_):
    raise RuntimeError("stopped")


def test_snapshot_survives_a_stop_at_each_write(spark, sf, folder, feed, monkeypatch):
    def run():
        sales.stream_snapshot(spark, sf, f"{folder}/landing/*/*.parquet", f"{folder}/out", f"{folder}/progress", 1)

    feed(0)
    run()
    feed(1)
    feed(2)
    add = sales.add_part
    for table in ("deliveries", "latest_records", "/snapshot"):
        def add_or_stop(df, path, name, table=table):
            if table not in path:
                return add(df, path, name)
            # What a write leaves that was cut short: files, but no mark of its end.
            df.limit(5).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/{name}.cut-{table[-3:]}")
            stopped()

        for module in (sales, keyed):
            monkeypatch.setattr(module, "add_part", add_or_stop)
        with pytest.raises(Exception, match="stopped"):
            run()
        assert sales.read_snapshot(spark, f"{folder}/out").count() > 0
    monkeypatch.undo()
    run()
    same(sales.read_snapshot(spark, f"{folder}/out"), build_snapshot(spark, sf))
    before = sales.finished_parts(spark, f"{folder}/out/snapshot")
    run()
    assert sales.finished_parts(spark, f"{folder}/out/snapshot") == before


def test_one_sale_merged_into_a_large_table(spark, sf, folder):
    preds = spark.read.parquet(f"{sf}/predictions_2017.parquet")
    snapshot = sales.upsert_merge(spark, sf, folder, preds)
    parcel = snapshot.where("transactiondate < '2017-12-01'").orderBy("parcelid").first().parcelid
    # A sale made up for the test.
    new = preds.limit(1).select(
        F.lit(-1).cast("long").alias("id"), F.lit(parcel).alias("parcelid"), F.lit(0.5).alias("logerror"),
        F.lit("2017-12-31").cast("date").alias("transactiondate"), "loaded_at",
    )
    merged = sales.upsert_merge(spark, sf, folder, new)
    same(merged, build_snapshot(spark, sf, preds.unionByName(new)))
    assert [r.id for r in merged.where(F.col("parcelid") == parcel).collect()] == [-1]


def changed_parcels(spark, d):
    """The parcel table after all changes, worked out in plain Python."""
    props, updates = read_table(spark, d, "properties_2017"), read_table(spark, d, "parcel_updates")
    last = {}
    for u in updates.collect():
        if u.parcelid not in last or (u.changed_at, u.update_id) > (last[u.parcelid].changed_at, last[u.parcelid].update_id):
            last[u.parcelid] = u
    new = spark.createDataFrame([tuple(u[c] for c in props.columns) for u in last.values() if not u.removed], props.schema)
    gone = spark.createDataFrame([(p,) for p in last], "parcelid long")
    return props.join(gone, "parcelid", "left_anti").select(*props.columns).unionByName(new)


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_parcel_changes_equal_a_rebuild(spark, data_root, name, folder):
    d = f"{data_root}/{name}"
    sales.upsert_merge(spark, d, folder, read_table(spark, d, "predictions_2017"))
    updates = read_table(spark, d, "parcel_updates")
    parcels = changed_parcels(spark, d)
    rebuilt = snapshot_from_records(parcels, latest_sale_records(read_table(spark, d, "predictions_2017"), SALE_CUTOFF), read_lookups(spark, d))
    # The later half comes first, and part of it again with the rest.
    for part in ("changed_at >= '2018-05-01'", "changed_at < '2018-06-01'"):
        sales.merge_parcel_updates(spark, d, folder, updates.where(part))
    same(sales.read_snapshot(spark, folder), rebuilt)
    before = keyed.finished_parts(spark, f"{folder}/snapshot")
    sales.merge_parcel_updates(spark, d, folder, updates)
    assert keyed.finished_parts(spark, f"{folder}/snapshot") == before
    # A sale that arrives later meets the changed parcel.
    sales.compact_snapshot(spark, folder)
    sales.upsert_merge(spark, d, folder, read_table(spark, d, "predictions_2017"))
    same(sales.read_snapshot(spark, folder), rebuilt)


def test_a_change_writes_its_own_keys_and_compaction_no_new_rows(spark, folder):
    schema = spark.range(1).withColumn("v", F.lit("a")).schema
    read = lambda: {tuple(r) for r in keyed.read_keyed(spark, folder, schema, "id").collect()}
    keyed.replace_keys(spark.range(1000).withColumn("v", F.lit("a")), spark.range(1000), folder, 1)
    change = spark.createDataFrame([(5, "b"), (5, "c"), (2000, None)], "id long, v string")
    keyed.replace_keys(change, spark.createDataFrame([(5,), (6,), (2000,)], "id long"), folder, 2)
    want = {(i, "a") for i in range(1000) if i not in (5, 6)} | {(5, "b"), (5, "c"), (2000, None)}
    parts = keyed.finished_parts(spark, folder)
    assert read() == want and spark.read.parquet(parts["000000002"]).count() == 4
    assert keyed.replaced_parts(spark, folder) == []
    # A compaction that was cut short counts for nothing.
    spark.range(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{folder}/000000002-base.cut")
    assert read() == want
    for _ in range(2):
        keyed.compact(spark, folder, schema, "id")
        assert read() == want and keyed.replaced_parts(spark, folder) == sorted(parts.values())
    keyed.replace_keys(change.where("id < 0"), spark.createDataFrame([(5,)], "id long"), folder, 3)
    assert read() == want - {(5, "b"), (5, "c")}


def test_landing_and_counts_with_a_batch_run_twice(spark, sf, folder, feed, monkeypatch):
    def run():
        sales.stream_monthly_counts(spark, f"{folder}/landing/*/*.parquet", f"{folder}/out", f"{folder}/progress", 1, refresh_every=2)

    feed(0)
    run()
    feed(1)
    feed(2)
    monkeypatch.setattr(sales, "monthly_counts", stopped)
    with pytest.raises(Exception, match="stopped"):
        run()
    monkeypatch.undo()
    run()
    records = spark.read.parquet(f"{sf}/predictions_2017.parquet").groupBy("id").agg(
        *[F.max(c).alias(c) for c in ("parcelid", "logerror", "transactiondate")])
    landed = sales.landed_records(spark, f"{folder}/out/records")
    same(landed.drop("first_loaded_at"), records)
    got = {r.month: r for r in sales.read_monthly_counts(spark, f"{folder}/out").collect()}
    want = sales.monthly_counts(records).collect()
    assert len(got) == len(want)
    for r in want:
        assert got[r.month][:3] == r[:3] and got[r.month].mean_logerror == pytest.approx(r.mean_logerror)


@pytest.mark.parametrize("first_store", [sales.STATE_ON_DISK, {}])
def test_seen_ids_are_kept_on_disk_and_outlast_a_restart(spark, folder, feed, monkeypatch, first_store):
    def run():
        query = sales.stream_land_records(spark, f"{folder}/landing/*/*.parquet", f"{folder}/records", f"{folder}/progress", 1)
        return any("rocksdb" in name for name in query.lastProgress["stateOperators"][0]["customMetrics"])

    feed(0)
    with monkeypatch.context() as m:
        m.setattr(sales, "STATE_ON_DISK", first_store)
        assert run() == bool(first_store)
    feed(2)
    # A stream that began with its state in memory goes on with it.
    assert run() == bool(first_store)
    landed = sales.landed_records(spark, f"{folder}/records")
    assert landed.count() == landed.select("id").distinct().count() == spark.read.parquet(f"{folder}/landing/*").select("id").distinct().count()


def test_nothing_written_yet(spark, folder):
    assert sales.finished_parts(spark, folder) == {}
    assert sales.read_snapshot(spark, folder).count() == sales.landed_records(spark, folder).count() == 0
    assert sales.read_monthly_counts(spark, folder).count() == 0


def test_a_large_merge_sorts_no_wide_rows(spark, capsys):
    wide, keys = spark.range(50).selectExpr("id", "id as a", "id as b"), spark.range(40)
    found = wide.join(broadcast_if_bounded(keys, 10), "id", "left_semi")
    found.explain()
    assert "ShuffledHashJoin" in capsys.readouterr().out
    assert found.count() == 40


def test_a_change_holds_the_rows_of_its_keys(spark, folder):
    table, schema = f"{folder}/t", T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])
    for number, rows in enumerate([[(1, "a"), (2, "b")], [(2, "c"), (2, "d")]], 1):
        keyed.replace_keys(spark.createDataFrame(rows, schema), spark.range(1, 4).toDF("k"), table, number)
    assert sorted(map(tuple, keyed.read_change(spark, table, schema, 2).collect())) == [(2, "c"), (2, "d")]


def test_a_large_merge_shuffles_only_sold_parcels(spark, sf, folder, monkeypatch, capsys):
    replace, before = sales.replace_keys, spark.conf.get("spark.sql.optimizer.runtime.bloomFilter.numBits", None)

    def explained(rows, *rest):
        rows.explain()
        replace(rows, *rest)

    monkeypatch.setattr(sales, "SMALL_MERGE", 0)
    monkeypatch.setattr(sales, "replace_keys", explained)
    preds = spark.read.parquet(f"{sf}/predictions_2017.parquet")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        merged = sales.upsert_merge(spark, sf, folder, preds)
    assert "might_contain" in capsys.readouterr().out
    assert spark.conf.get("spark.sql.optimizer.runtime.bloomFilter.numBits", None) == before
    same(merged, build_snapshot(spark, sf))
