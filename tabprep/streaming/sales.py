"""Sale-feed maintenance: landing, latest-sale snapshot and monthly counts.

A micro-batch appends its own records and reads no table, so its cost follows
the batch and not the history.  The tables that readers use are brought up to
date apart from that, at the end of a run or every few batches.

The snapshot, the latest sale records and the changes of parcels are tables of
changes (``tabprep.streaming.keyed``): a merge writes only the parcels that it changes, and
compaction is a step of its own.  Nothing is overwritten, so what was cut short is ignored and done again.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabprep.plans.housing_snapshot import (
    SALE_CUTOFF,
    SNAPSHOT_COLUMNS,
    SNAPSHOT_SCHEMA,
    latest_sale_records,
    read_lookups,
    sale_records,
    snapshot_from_records,
)
from tabprep.operators.relational import broadcast_if_bounded
from tabprep.session import session_settings, work_dir
from tabprep.sources.tables import PARCEL_UPDATES_SCHEMA, PREDICTIONS_SCHEMA, read_table
from tabprep.streaming.keyed import add_part, compact, finished_parts, last_change, read_change, read_keyed, read_parts, replace_keys

LATEST_SCHEMA = T.StructType([f for f in PREDICTIONS_SCHEMA.fields if f.name != "loaded_at"])
#: Sales of a merge up to which parcels are looked up without being shuffled.
SMALL_MERGE = 200_000
#: For larger merges: a Bloom filter of the sold parcels drops the others where the parcel table is read, so
#: that only wide rows which a merge needs are shuffled.
SKIP_UNSOLD_PARCELS = {
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "10g",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": "4000000",
    "spark.sql.optimizer.runtime.bloomFilter.numBits": "33554432",
}
#: The ids that a stream has seen grow with its history.  They are kept on the executors' disks, with a
#: bounded part of them in memory, and a batch saves only its own changes.  A stream that began with another store keeps it.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
LANDED = "id long, parcelid long, logerror double, transactiondate date, first_loaded_at timestamp_ntz"
MONTHLY = "month date, n_sales long, n_parcels long, mean_logerror double"


# ---------------------------------------------------------------- streams

def sale_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The sale feed as a stream of Parquet files arriving under ``source``."""
    r = spark.readStream.schema(PREDICTIONS_SCHEMA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(source)


def _run(stream: DataFrame, add: Callable[[DataFrame, str], None], refresh: Callable[[], None] | None, checkpoint: str,
         available_now: bool, refresh_every: int):
    """Run ``add(batch, name)`` for each micro-batch, and ``refresh`` after every
    ``refresh_every`` of them and at the end.  A batch that is repeated after a
    stop has the same name as before."""
    def each(batch: DataFrame, number: int) -> None:
        query = batch.sparkSession.read.json(f"{checkpoint}/metadata").first()["id"]
        add(batch, f"{query}-{number:09d}")
        if refresh and (number + 1) % refresh_every == 0:
            refresh()

    writer = stream.writeStream.outputMode("update").foreachBatch(each).option("checkpointLocation", checkpoint)
    if not available_now:
        return writer.start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if refresh:
        refresh()
    return query


# ---------------------------------------------------------------- landing with de-duplication

def first_deliveries(stream: DataFrame) -> DataFrame:
    """Records of a sale stream that no earlier micro-batch held, one row per id.

    The ids seen so far are kept in the stream's state store, so a batch looks
    up only its own.  Within a batch the earliest delivery counts.
    """
    seen = stream.withColumn("batch_time", F.current_timestamp()).groupBy("id").agg(
        *[F.max(c).alias(c) for c in ("parcelid", "logerror", "transactiondate")],
        F.min("loaded_at").alias("first_loaded_at"),
        F.min("batch_time").alias("first_batch"), F.max("batch_time").alias("last_batch"),
    )
    return seen.where("first_batch = last_batch").drop("first_batch", "last_batch")


def stream_land_records(spark: SparkSession, source: str, table: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True,
                        refresh: Callable[[], None] | None = None, refresh_every: int = 100):
    """Land the feed into an append-only table holding each id once, with its
    first delivery time."""
    def land(batch: DataFrame, name: str) -> None:
        if name in finished_parts(spark, table):
            # The ids of a repeated batch must still reach the state store.
            batch.write.format("noop").mode("overwrite").save()
        else:
            add_part(batch, table, name)

    new = first_deliveries(sale_stream(spark, source, max_files_per_trigger))
    with session_settings(spark, STATE_ON_DISK):
        return _run(new, land, refresh, checkpoint, available_now, refresh_every)


def landed_records(spark: SparkSession, table: str) -> DataFrame:
    return read_parts(spark, LANDED, finished_parts(spark, table).values())


# ---------------------------------------------------------------- latest records and snapshot

def add_deliveries(records: DataFrame, out_dir: str, name: str) -> None:
    """Note sale records for the next ``merge_changes``.  Only dated ones matter."""
    merged = last_change(records.sparkSession, f"{out_dir}/snapshot")
    add_part(sale_records(records).where("transactiondate is not null"), f"{out_dir}/deliveries-{merged}", name)


def latest_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """The records on each parcel's latest sale date, also of parcels that the snapshot leaves out."""
    return read_keyed(spark, f"{out_dir}/latest_records", LATEST_SCHEMA, "parcelid")


def merge_changes(spark: SparkSession, data_dir: str, out_dir: str, cutoff: dt.date = SALE_CUTOFF) -> None:
    """Fold the deliveries noted since the last merge into the latest records and the snapshot.

    For each parcel a later date replaces its records, an equal date adds tied
    records, an earlier date and a repeated id change nothing; a latest sale
    after ``cutoff`` takes the parcel out.  Only the parcels with deliveries are written.
    Without new deliveries nothing happens.
    """
    snapshot, latest = f"{out_dir}/snapshot", f"{out_dir}/latest_records"
    deliveries = finished_parts(spark, f"{out_dir}/deliveries-{last_change(spark, snapshot)}")
    if not deliveries:
        return
    number = 1 + last_change(spark, snapshot, latest)
    added = read_parts(spark, LATEST_SCHEMA, deliveries.values())
    touched = added.select("parcelid").distinct()
    known = latest_records(spark, out_dir).join(touched, "parcelid", "left_semi")
    replace_keys(latest_sale_records(added.unionByName(known)), touched, latest, number)

    records = read_change(spark, latest, LATEST_SCHEMA, number).where(F.col("transactiondate") <= F.lit(cutoff))
    rows = snapshot_from_records(current_parcels(spark, data_dir, out_dir), broadcast_if_bounded(records, SMALL_MERGE), read_lookups(spark, data_dir))
    with session_settings(spark, SKIP_UNSOLD_PARCELS):
        replace_keys(rows, touched, snapshot, number)


def read_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    """The snapshot as it is now."""
    return read_keyed(spark, f"{out_dir}/snapshot", SNAPSHOT_SCHEMA, "parcelid").select(*SNAPSHOT_COLUMNS)


def compact_snapshot(spark: SparkSession, out_dir: str) -> None:
    """Write the latest records, the parcel changes and the snapshot into few files, with no change to their rows."""
    for table, schema in (("latest_records", LATEST_SCHEMA), ("parcels", PARCEL_UPDATES_SCHEMA), ("snapshot", SNAPSHOT_SCHEMA)):
        compact(spark, f"{out_dir}/{table}", schema, "parcelid")


def stream_snapshot(spark: SparkSession, data_dir: str, source: str, out_dir: str, checkpoint: str,
                    max_files_per_trigger: int | None = None, available_now: bool = True, merge_every: int = 100):
    """Keep the snapshot in ``out_dir`` current as sale records stream in under ``source``."""
    return _run(sale_stream(spark, source, max_files_per_trigger), lambda batch, name: add_deliveries(batch, out_dir, name),
                lambda: merge_changes(spark, data_dir, out_dir), checkpoint, available_now, merge_every)


def upsert_merge(spark: SparkSession, data_dir: str, out_dir: str, updates: DataFrame) -> DataFrame:
    """Merge a batch of sale deliveries into the written snapshot, parcel by
    parcel, and return the updated snapshot.  Repeating a merge changes no row."""
    add_deliveries(updates, out_dir, uuid.uuid4().hex)
    merge_changes(spark, data_dir, out_dir)
    return read_snapshot(spark, out_dir)


def snapshot_upsert_merge(spark: SparkSession, data_dir: str, split_at: dt.datetime = dt.datetime(2017, 10, 1),
                          out_dir: str | None = None) -> DataFrame:
    """Write the snapshot from deliveries loaded before ``split_at``, then merge
    the later deliveries into it; the result equals a full rebuild."""
    out = out_dir or f"{work_dir(spark)}/tabprep/upsert-{uuid.uuid4().hex[:12]}"
    preds = read_table(spark, data_dir, "predictions_2017")
    upsert_merge(spark, data_dir, out, preds.where(F.col("loaded_at") < F.lit(split_at)))
    return upsert_merge(spark, data_dir, out, preds.where(F.col("loaded_at") >= F.lit(split_at)))


# ---------------------------------------------------------------- changes of parcels

def latest_updates(updates: DataFrame) -> DataFrame:
    """The update of each parcel that took effect last; of equal times the one with the higher ``update_id``."""
    order = F.struct("changed_at", "update_id", F.struct(*[F.col(f.name) for f in PARCEL_UPDATES_SCHEMA.fields]).alias("row"))
    return updates.groupBy("parcelid").agg(F.max(order).alias("last")).select("last.row.*")


def current_parcels(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """The parcel table with all merged changes."""
    parcels = read_table(spark, data_dir, "properties_2017")
    if not finished_parts(spark, f"{out_dir}/parcels"):
        return parcels
    changed = read_keyed(spark, f"{out_dir}/parcels", PARCEL_UPDATES_SCHEMA, "parcelid")
    others = parcels.join(broadcast_if_bounded(changed.select("parcelid")), "parcelid", "left_anti")
    return others.unionByName(changed.where("not removed").select(*parcels.columns))


def merge_parcel_updates(spark: SparkSession, data_dir: str, out_dir: str, updates: DataFrame, cutoff: dt.date = SALE_CUTOFF) -> None:
    """Correct, add or strike off parcels in the written snapshot.

    An update replaces the parcel's whole record.  Updates older than one that was merged before change
    nothing, so they may come in any order and repeatedly.  Only changed parcels are written.
    """
    # Deliveries are noted for the snapshot as it is, so they go first.
    merge_changes(spark, data_dir, out_dir, cutoff)
    snapshot, parcels = f"{out_dir}/snapshot", f"{out_dir}/parcels"
    known = read_keyed(spark, parcels, PARCEL_UPDATES_SCHEMA, "parcelid").select("parcelid", F.struct("changed_at", "update_id").alias("known"))
    new = latest_updates(updates).join(known, "parcelid", "left")
    new = new.where("known is null or struct(changed_at, update_id) > known").drop("known")
    if new.isEmpty():
        return
    touched = new.select("parcelid")
    records = latest_records(spark, out_dir).where(F.col("transactiondate") <= F.lit(cutoff)).join(touched, "parcelid", "left_semi")
    rows = snapshot_from_records(new.where("not removed"), records, read_lookups(spark, data_dir))
    # The snapshot comes first: after a stop between the two writes both are done again.
    replace_keys(rows, touched, snapshot, 1 + last_change(spark, snapshot))
    replace_keys(new, touched, parcels, 1 + last_change(spark, parcels))


def snapshot_parcel_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the snapshot, then merge the parcel changes into it; the result equals a rebuild from changed parcels."""
    out = f"{work_dir(spark)}/tabprep/parcel-updates-{uuid.uuid4().hex[:12]}"
    upsert_merge(spark, data_dir, out, read_table(spark, data_dir, "predictions_2017"))
    merge_parcel_updates(spark, data_dir, out, read_table(spark, data_dir, "parcel_updates"))
    return read_snapshot(spark, out)


# ---------------------------------------------------------------- monthly counts

def monthly_counts(records: DataFrame) -> DataFrame:
    """Sales, distinct parcels and mean log error per sale month of records with one row per id."""
    dated = records.where("transactiondate is not null")
    return dated.groupBy(F.trunc("transactiondate", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_sales"), F.count_distinct("parcelid").alias("n_parcels"),
        F.avg("logerror").alias("mean_logerror"))


def stream_monthly_counts(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True, refresh_every: int = 100):
    """Keep the monthly counts in ``out_dir`` current, each record counted once
    in its sale month however late it arrives."""
    records, result = f"{out_dir}/records", f"{out_dir}/monthly"

    def refresh() -> None:
        add_part(monthly_counts(landed_records(spark, records)), result, f"{1 + last_change(spark, result):09d}")

    return stream_land_records(spark, source, records, checkpoint, max_files_per_trigger, available_now, refresh, refresh_every)


def read_monthly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    parts = finished_parts(spark, f"{out_dir}/monthly")
    return read_parts(spark, MONTHLY, [parts[max(parts)]] if parts else [])
