"""Jobs that check the housing tables: lost sales, repeated changes, spread and drift of values, columns that go together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.functions.columns import mark_categorical, numeric_columns, string_columns
from tabprep.functions.split import exact_split
from tabprep.operators.clean import drop_keyed_duplicates
from tabprep.operators.profile import repeated_columns, value_distributions
from tabprep.operators.relational import group_max
from tabprep.operators.stats import corr_pairs, sample_distances
from tabprep.plans.housing import CATEGORIES, SPLIT_SEED, housing_prepared_splits
from tabprep.plans.housing_snapshot import SALE_CUTOFF, housing_snapshot, sale_records
from tabprep.sources.tables import LOOKUPS, read_table

KEYS = ["id", "parcelid"]
#: Sales from this day on count as new.
NEW_SALES = dt.date(2017, 10, 1)
#: Tables in which columns that repeat another are looked for, with their key.
REPEATS_IN = {"passengers": "passenger_id", "properties_2017": "parcelid"}


def rejected_sales(properties: DataFrame, predictions: DataFrame, cutoff: dt.date = SALE_CUTOFF) -> DataFrame:
    """Sale records that the snapshot leaves out, each with the first reason that holds.

    Returns ``id, parcelid, transactiondate, reason``.  What a reason needs to know of a parcel is gathered per
    parcel first; the join then keeps every record, also those of unknown parcels.
    """
    # A delivery may lack the date that another one of the same record has.
    records = sale_records(predictions).groupBy("id").agg(*[F.max(c).alias(c) for c in ("parcelid", "transactiondate")])
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    latest = group_max(records, "parcelid", "transactiondate", "latest")
    parcels = latest.join(properties.select("parcelid", located.alias("located")), "parcelid", "left")
    reason = (
        F.when(F.col("transactiondate").isNull(), "no_date")
        .when(F.col("transactiondate") < F.col("latest"), "superseded")
        .when(F.col("located").isNull(), "unknown_parcel")
        .when(~F.col("located"), "no_location")
        .when(F.col("transactiondate") > F.lit(cutoff), "after_cutoff")
    )
    judged = records.join(parcels, "parcelid", "left").select("id", "parcelid", "transactiondate", reason.alias("reason"))
    return judged.where("reason is not null")


def snapshot_rejected_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale record is either in the snapshot or here."""
    return rejected_sales(read_table(spark, data_dir, "properties_2017"), read_table(spark, data_dir, "predictions_2017"))


SNAPSHOT_REJECTED_SALES_SQL = """
WITH recs AS (SELECT id, max(parcelid) AS parcelid, max(transactiondate) AS transactiondate FROM predictions_2017 GROUP BY id)
SELECT r.id, r.parcelid, r.transactiondate,
  CASE WHEN r.transactiondate IS NULL THEN 'no_date'
       WHEN EXISTS (SELECT 1 FROM recs l WHERE l.parcelid = r.parcelid AND l.transactiondate > r.transactiondate) THEN 'superseded'
       WHEN p.parcelid IS NULL THEN 'unknown_parcel'
       WHEN p.latitude IS NULL OR p.longitude IS NULL THEN 'no_location'
       ELSE 'after_cutoff' END AS reason
FROM recs r LEFT JOIN properties_2017 p ON p.parcelid = r.parcelid
WHERE reason <> 'after_cutoff' OR r.transactiondate > DATE '2017-12-31'"""


def snapshot_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per value for the snapshot's texts and categories, ten bins for its measures."""
    return value_distributions(mark_categorical(housing_snapshot(spark, data_dir), CATEGORIES), exclude=KEYS)


def parcel_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson's r for every two numeric columns of the parcel table; tiny p-values are given as 0."""
    props = read_table(spark, data_dir, "properties_2017")
    found = corr_pairs(props, numeric_columns(props, exclude=["parcelid"]))
    return found.withColumn("p", F.when(F.col("p") < 1e-12, 0.0).otherwise(F.col("p")))


def parcel_updates_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parcel changes without those that were delivered again under another id."""
    return drop_keyed_duplicates(read_table(spark, data_dir, "parcel_updates"), "update_id")


PARCEL_UPDATES_DEDUP_SQL = """
SELECT min(update_id) AS update_id, * EXCLUDE (update_id) FROM parcel_updates GROUP BY ALL"""


def columns_repeated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the passenger and parcel tables that only repeat another column."""
    found = [
        repeated_columns(read_table(spark, data_dir, t), exclude=[key]).select(F.lit(t).alias("table_name"), "*")
        for t, key in REPEATS_IN.items()
    ]
    return found[0].unionByName(found[1])


def housing_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the columns of new sales are from those of earlier ones."""
    snap = housing_snapshot(spark, data_dir)
    categories = [*string_columns(snap), *CATEGORIES, *[i for _, i, _ in LOOKUPS]]
    new = F.col("transactiondate") >= F.lit(NEW_SALES)
    found = sample_distances(mark_categorical(snap, categories), new, exclude=[*KEYS, "transactiondate"])
    return found.toDF("column_name", "n_old", "n_new", "missing_old", "missing_new", "distance")


def exact_sizes(n: int) -> dict[str, int]:
    """A fifth of ``n`` rows for testing and three tenths of the rest for validation, both rounded up."""
    test = -(-n // 5)
    validate = -(-3 * (n - test) // 10)
    return {"test": test, "validate": validate, "train": n - test - validate}


def housing_exact_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared homes in splits of exact sizes."""
    return exact_split(housing_prepared_splits(spark, data_dir).select("id"), "id", SPLIT_SEED, exact_sizes)


