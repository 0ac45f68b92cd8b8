"""Housing jobs: sale-feed checks, profiles of the parcel table and of the
snapshot, cleaning, outlier handling, splits, statistics and models.

Every function takes ``(spark, data_dir)`` and reads the tables under
``data_dir``; jobs on the snapshot reuse the written snapshot table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.functions.columns import join_null_safe, mark_categorical, numeric_columns, qcol, string_columns
from tabprep.functions.quantiles import quantile_table, quantiles
from tabprep.operators import clean, distributions, profile, regression, stats
from tabprep.operators.features import MinMaxScaler, add_split
from tabprep.operators.relational import bounded_tables, broadcast_if_bounded, head, lookup_row
from tabprep.plans.housing_snapshot import (
    DESCRIPTION_COLUMNS,
    HOUSING_TABLES,
    housing_snapshot,
    latest_sale_records,
    sale_records,
)
from tabprep.session import written_table
from tabprep.sources.tables import LOOKUPS, SOURCE_TABLES, read_table, table_file

CORE_MEASURES = ["bedrooms", "bathrooms", "area", "tax_value", "taxamount", "logerror"]
CORR_COLUMNS = ["bedrooms", "bathrooms", "area", "tax_value", "taxamount", "year_built", "lotsizesquarefeet", "logerror"]
BOX_COLUMNS = ["bedrooms", "bathrooms", "area", "tax_value", "taxamount"]
OUTLIER_COLUMNS = ["bedrooms", "bathrooms", "area", "tax_value"]
OLS_FEATURES = ["area", "bedrooms", "bathrooms"]
SELECTION_FEATURES = ["bedrooms", "bathrooms", "area", "year_built", "lotsizesquarefeet"]
# Numbers that name a thing rather than measure it.
CATEGORIES = ["fips", "year_built"]
SPLIT_SEED = 123


def _props(spark, data_dir):
    return read_table(spark, data_dir, "properties_2017")


def _preds(spark, data_dir):
    return read_table(spark, data_dir, "predictions_2017")


# ---------------------------------------------------------------- sale feed

def latest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale record on its parcel's latest sale date, ties kept, each id once."""
    return latest_sale_records(_preds(spark, data_dir)).select("id", "parcelid", "logerror", "transactiondate")


def last_transaction_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest sale date (NULL if none) and number of distinct sale ids per parcel."""
    return _preds(spark, data_dir).groupBy("parcelid").agg(
        F.max("transactiondate").alias("last_transactiondate"),
        F.count_distinct("id").alias("n_sales"),
    )


def resent_prediction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale ids delivered more than once: deliveries, exact copies among them,
    and first and last delivery time."""
    p = _preds(spark, data_dir)
    return p.groupBy("id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct(F.struct(*[qcol(c) for c in p.columns])).alias("__distinct"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    ).where(F.col("deliveries") > 1).select(
        "id", "deliveries", (F.col("deliveries") - F.col("__distinct")).alias("exact_copies"),
        "first_loaded_at", "last_loaded_at")


def predictions_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct sale-feed row once (NULL equals NULL)."""
    return clean.drop_duplicates(_preds(spark, data_dir))


def _month(c):
    return F.trunc(c, "month").alias("month")


def monthly_logerror_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sale month: records, distinct parcels, mean and quartiles of log error."""
    recs = sale_records(_preds(spark, data_dir)).where(F.col("transactiondate").isNotNull()).dropDuplicates(["id"])
    recs = recs.select(_month(F.col("transactiondate")), "id", "parcelid", "logerror")
    counts = recs.groupBy("month").agg(F.count(F.lit(1)).alias("n_sales"), F.count_distinct("parcelid").alias("n_parcels"))
    q = quantile_table(recs, ["logerror"], [0.25, 0.5, 0.75], ["q25", "median", "q75"], by=["month"],
                       extra=[F.avg("value").alias("mean_logerror")])
    return counts.join(q.drop("column_name", "n"), "month", "left").select(
        "month", "n_sales", "n_parcels", "mean_logerror", "q25", "median", "q75")


def approx_distinct_parcels_by_month(spark: SparkSession, data_dir: str, rsd: float = 0.01,
                                     exact_below: int = 1000) -> DataFrame:
    """Distinct parcels sold per month from a HyperLogLog sketch (relative
    standard deviation ``rsd``); months whose estimate is small are recounted
    exactly so small counts are exact."""
    p = _preds(spark, data_dir).where(F.col("transactiondate").isNotNull()).select(
        _month(F.col("transactiondate")), "parcelid")
    est = p.groupBy("month").agg(F.approx_count_distinct("parcelid", rsd).alias("approx_parcels"))
    small = [r["month"] for r in est.where(F.col("approx_parcels") < int(exact_below * 1.2)).collect()]
    if not small:
        return est
    exact = p.where(F.col("month").isin(small)).groupBy("month").agg(F.count_distinct("parcelid").alias("exact"))
    return est.join(exact, "month", "left").select(
        "month", F.coalesce("exact", "approx_parcels").cast("long").alias("approx_parcels"))


# ---------------------------------------------------------------- parcel table

def first_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five parcels with the smallest parcel id (a top-k)."""
    return head(_props(spark, data_dir), "parcelid", 5)


def properties_column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.table_info(_props(spark, data_dir))


def properties_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    props = _props(spark, data_dir)
    return profile.describe(props, numeric_columns(props, exclude=["parcelid"]))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.count_distinct(_props(spark, data_dir))


def distinct_landuse_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.distinct_values(_props(spark, data_dir), "propertycountylandusecode")


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.drop_sparse_columns(_props(spark, data_dir), 0.5)


def drop_sparse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.drop_sparse_rows(_props(spark, data_dir), 0.75)


def lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lookup id column of the parcel table: rows with an id, how many
    match the lookup, and the distinct unmatched ids in order."""
    props = _props(spark, data_dir)
    ids = F.array(*[F.struct(F.lit(i).alias("id_column"), qcol(i).alias("id")) for _, i, _ in LOOKUPS])
    long = props.select(F.inline(ids)).where(F.col("id").isNotNull())
    per_id = long.groupBy("id_column", "id").agg(F.count(F.lit(1)).alias("c"))
    known = None
    for t, i, _ in LOOKUPS:
        k = read_table(spark, data_dir, t).select(F.lit(i).alias("id_column"), qcol(i).alias("id"), F.lit(True).alias("m"))
        known = k if known is None else known.unionByName(k)
    known = bounded_tables([known.distinct()])[0]
    flagged = per_id.join(known, ["id_column", "id"], "left")
    out = flagged.groupBy("id_column").agg(
        F.sum("c").alias("n_with_id"),
        F.sum(F.when(F.col("m"), F.col("c")).otherwise(0)).alias("n_matched"),
        F.sort_array(F.collect_list(F.when(F.col("m").isNull(), F.col("id")))).alias("unmatched_ids"),
    )
    names = spark.createDataFrame([(i,) for _, i, _ in LOOKUPS], "id_column string")
    return names.join(out, "id_column", "left").select(
        "id_column",
        F.coalesce("n_with_id", F.lit(0)).cast("long").alias("n_with_id"),
        F.coalesce("n_matched", F.lit(0)).cast("long").alias("n_matched"),
        (F.coalesce("n_with_id", F.lit(0)) - F.coalesce("n_matched", F.lit(0))).cast("long").alias("n_unmatched"),
        F.coalesce("unmatched_ids", F.array().cast("array<bigint>")).alias("unmatched_ids"))


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the twelve source tables (one job)."""
    out = None
    for t in SOURCE_TABLES:
        s = profile.table_shape(read_table(spark, data_dir, t), t)
        out = s if out is None else out.unionByName(s)
    return out


# ---------------------------------------------------------------- snapshot profiles

def snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return housing_snapshot(spark, data_dir)


def parcel_lookup(spark: SparkSession, data_dir: str, parcelid: int | None = None) -> DataFrame:
    """Snapshot rows of one parcel; by default the parcel with the most sale rows."""
    if parcelid is None:
        top = _preds(spark, data_dir).groupBy("parcelid").agg(F.count(F.lit(1)).alias("n")) \
            .orderBy(F.desc("n"), "parcelid").limit(1).collect()
        if not top:
            return housing_snapshot(spark, data_dir).where(F.lit(False))
        parcelid = top[0]["parcelid"]
    return lookup_row(housing_snapshot(spark, data_dir), "parcelid", int(parcelid))


def snapshot_ties_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parcels with several snapshot rows (tied latest sale records)."""
    return housing_snapshot(spark, data_dir).groupBy("parcelid").agg(
        F.count(F.lit(1)).alias("n_rows"), F.max("transactiondate").alias("transactiondate")
    ).where(F.col("n_rows") > 1)


def missing_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.missing_value_summary(housing_snapshot(spark, data_dir))


def missing_by_row(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.nulls_by_row(housing_snapshot(spark, data_dir), "id")


def snapshot_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    snap = housing_snapshot(spark, data_dir)
    return profile.value_counts(snap, string_columns(snap))


def tax_value_binned_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.value_counts_binned(housing_snapshot(spark, data_dir), "tax_value", 10)


def _with_all_columns(spark, wide: DataFrame, columns: list[str]) -> DataFrame:
    names = spark.createDataFrame([(i, c) for i, c in enumerate(columns)], "__pos int, column_name string")
    return names.join(wide, "column_name", "left").orderBy("__pos").drop("__pos")


def housing_quartiles(spark: SparkSession, data_dir: str, method: str = "exact") -> DataFrame:
    """Interpolated quartiles of the core measures (NULL for a column without values)."""
    q = quantile_table(housing_snapshot(spark, data_dir), CORE_MEASURES, [0.25, 0.5, 0.75], ["q25", "q50", "q75"],
                       method=method)
    return _with_all_columns(spark, q, CORE_MEASURES).select("column_name", "q25", "q50", "q75")


def approx_housing_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles from a bounded-memory sketch: rank error at most n/10000."""
    return housing_quartiles(spark, data_dir, method="approx")


def approx_outlier_fences(spark: SparkSession, data_dir: str, k: float = 1.5) -> DataFrame:
    """Fences from sketch quartiles and the count of values strictly outside."""
    snap = housing_snapshot(spark, data_dir)
    fences = clean.iqr_fences(snap, OUTLIER_COLUMNS, k, method="approx")
    aggs = []
    for i, c in enumerate(OUTLIER_COLUMNS):
        q1, q3, lo, hi = fences[c]
        x = qcol(c)
        aggs.append(F.count_if((x < F.lit(lo)) | (x > F.lit(hi))).alias(f"o{i}") if lo is not None else F.lit(0).alias(f"o{i}"))
    counts = snap.agg(*aggs)
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(fences[c][0]).cast("double").alias("q1"),
                             F.lit(fences[c][1]).cast("double").alias("q3"),
                             F.lit(fences[c][2]).cast("double").alias("lower_fence"),
                             F.lit(fences[c][3]).cast("double").alias("upper_fence"),
                             F.col(f"o{i}").cast("long").alias("n_outside")) for i, c in enumerate(OUTLIER_COLUMNS)])
    return counts.select(F.inline(arr))


def _fips_groups(snap: DataFrame) -> DataFrame:
    return snap.groupBy("fips").agg(F.count(F.lit(1)).alias("n_rows"))


def approx_county_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per county (NULL county its own group): exact rows, sketch medians."""
    snap = housing_snapshot(spark, data_dir)
    q = quantiles(snap, ["tax_value", "logerror"], [0.5], by=["fips"], method="approx")
    wide = q.groupBy("fips").agg(
        F.max(F.when(F.col("column_name") == "tax_value", F.col("value"))).alias("median_tax_value"),
        F.max(F.when(F.col("column_name") == "logerror", F.col("value"))).alias("median_logerror"))
    return join_null_safe(_fips_groups(snap), wide, ["fips"], "left")


def county_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per county: rows, parcels, median value, median value per square foot, mean log error."""
    snap = housing_snapshot(spark, data_dir)
    base = snap.groupBy("fips").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("parcelid").alias("n_parcels"),
        F.avg("logerror").alias("mean_logerror"))
    per_sqft = F.when(F.col("area") > 0, F.col("tax_value") / F.col("area"))
    q = quantiles(snap.select("fips", "tax_value", per_sqft.alias("value_per_sqft")), ["tax_value", "value_per_sqft"],
                  [0.5], by=["fips"])
    wide = q.groupBy("fips").agg(
        F.max(F.when(F.col("column_name") == "tax_value", F.col("value"))).alias("median_tax_value"),
        F.max(F.when(F.col("column_name") == "value_per_sqft", F.col("value"))).alias("median_value_per_sqft"))
    return join_null_safe(base, wide, ["fips"], "left").select(
        "fips", "n_rows", "n_parcels", "median_tax_value", "median_value_per_sqft", "mean_logerror")


def landuse_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per land-use type (NULL its own group) and snapshot column: missing count and percent."""
    snap = housing_snapshot(spark, data_dir)
    cols = snap.columns
    agg = snap.groupBy("propertylandusedesc").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(profile.is_missing(snap, c)).alias(f"m{i}") for i, c in enumerate(cols)])
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("num_missing")) for i, c in enumerate(cols)])
    return agg.select("propertylandusedesc", "n_rows", F.inline(arr)).select(
        "propertylandusedesc", "column_name", "n_rows", "num_missing",
        (F.col("num_missing") * 100.0 / F.col("n_rows")).alias("percent_missing"))


def county_outlier_share(spark: SparkSession, data_dir: str, k: float = 1.5) -> DataFrame:
    """Per county: the upper IQR fence of assessed value and the rows above it."""
    snap = housing_snapshot(spark, data_dir).where(F.col("tax_value").isNotNull() & F.col("fips").isNotNull())
    q = quantile_table(snap, ["tax_value"], [0.25, 0.75], ["q1", "q3"], by=["fips"])
    fences = q.select("fips", (F.col("q3") + k * (F.col("q3") - F.col("q1"))).alias("upper_fence"))
    j = snap.select("fips", "tax_value").join(broadcast_if_bounded(fences), "fips")
    over = F.col("tax_value") - F.col("upper_fence")
    return j.groupBy("fips", "upper_fence").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(over > 0).alias("n_above"),
        F.coalesce(F.max(F.when(over > 0, over)), F.lit(0.0)).alias("max_excess"),
    ).select("fips", "n", "upper_fence", "n_above", (F.col("n_above") / F.col("n")).alias("share_above"), "max_excess")


def year_built_decade_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per decade built (NULL its own group): rows, median area and median value."""
    snap = housing_snapshot(spark, data_dir).withColumn(
        "decade", (F.floor(F.col("year_built") / 10) * 10).cast("int"))
    base = snap.groupBy("decade").agg(F.count(F.lit(1)).alias("n_rows"))
    q = quantiles(snap, ["area", "tax_value"], [0.5], by=["decade"])
    wide = q.groupBy("decade").agg(
        F.max(F.when(F.col("column_name") == "area", F.col("value"))).alias("median_area"),
        F.max(F.when(F.col("column_name") == "tax_value", F.col("value"))).alias("median_tax_value"))
    return join_null_safe(base, wide, ["decade"], "left")


def housing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.summarize(mark_categorical(housing_snapshot(spark, data_dir), CATEGORIES), "id")


# ---------------------------------------------------------------- cleaning

def _side_tables(spark: SparkSession, data_dir: str, tables: dict) -> None:
    """Write each table (name: function that builds it) unless it is complete already."""
    for name, build in tables.items():
        written_table(spark, name, _inputs(data_dir), build)


def _inputs(data_dir: str) -> list[str]:
    return [table_file(data_dir, t) for t in HOUSING_TABLES]


def clean_dedup(snap: DataFrame) -> DataFrame:
    """Drop columns under half filled, rows under half filled, then repeated rows."""
    return clean.drop_duplicates(clean.handle_missing_values(snap, 0.5, 0.5))


def housing_clean_dedup(spark: SparkSession, data_dir: str, side_outputs: bool = True) -> DataFrame:
    """The cleaned snapshot; the summary and missing reports of the uncleaned one are written beside it."""
    snap = housing_snapshot(spark, data_dir)
    if side_outputs:
        _side_tables(spark, data_dir, {
            "housing_summary": lambda: profile.summarize(mark_categorical(snap, CATEGORIES), "id"),
            "housing_missing_by_column": lambda: profile.missing_value_summary(snap),
            "housing_missing_by_row": lambda: profile.nulls_by_row(snap, "id", sort=False),
        })
    return clean_dedup(snap)


def explore_cleanup(snap: DataFrame) -> DataFrame:
    """Thresholds 0.5 (columns) and 0.75 (rows), then complete rows only."""
    return clean.drop_incomplete_rows(clean.handle_missing_values(snap, 0.5, 0.75))


def _histogram_columns(df: DataFrame) -> list[str]:
    return numeric_columns(mark_categorical(df, CATEGORIES), exclude=["id", "parcelid"], include_categorical=False)


def explore_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploration-cleaned snapshot, written once and reused by the jobs
    that describe it (histograms, box statistics)."""
    snap = housing_snapshot(spark, data_dir)
    return written_table(spark, "housing_explore_cleaned", _inputs(data_dir), lambda: explore_cleanup(snap))


def housing_explore_cleanup(spark: SparkSession, data_dir: str, side_outputs: bool = True) -> DataFrame:
    """Exploration cleanup; side outputs: missing reports before and after the
    thresholds, box statistics and 5-bin histograms of the cleaned rows."""
    snap = housing_snapshot(spark, data_dir)
    out = explore_cleaned(spark, data_dir)
    if side_outputs:
        _side_tables(spark, data_dir, {
            "housing_missing_before": lambda: profile.missing_value_summary(snap),
            "housing_missing_after": lambda: profile.missing_value_summary(clean.handle_missing_values(snap, 0.5, 0.75)),
            "housing_explored_boxes": lambda: distributions.box_stats(out, BOX_COLUMNS),
            "housing_explored_histograms": lambda: distributions.histogram(out, _histogram_columns(out), 5),
        })
    return out


def housing_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = explore_cleaned(spark, data_dir)
    return distributions.histogram(rows, _histogram_columns(rows), 5)


def housing_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.box_stats(explore_cleaned(spark, data_dir), BOX_COLUMNS)


# ---------------------------------------------------------------- modelling preparation

def housing_prepared_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequential IQR outlier removal (k = 1.5) on four columns, split by id, median
    fill of year_built learned on train; fips and year_built tagged categorical.

    The fitted median is written first, for use on new rows.  The splits are one
    table partitioned by split (one folder each)."""
    snap = housing_snapshot(spark, data_dir)

    def build():
        split = add_split(clean.remove_outliers(snap, OUTLIER_COLUMNS, 1.5), "id", SPLIT_SEED)
        fit = lambda: clean.MedianImputer.fit(split.where("split = 'train'"), ["year_built"]).table(spark)
        learned = written_table(spark, "housing_year_built_median", _inputs(data_dir), fit)
        return clean.MedianImputer.read(learned).transform(split)

    df = written_table(spark, "housing_prepared_splits", _inputs(data_dir), build, partition_by=["split"])
    return mark_categorical(df.select(*snap.columns, "split"), CATEGORIES)


def housing_scaled_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale bathrooms and tax_value with train's range, in every split.

    The splits are written as one table with a folder each, and the fitted
    range beside it, for use on new rows."""
    def build():
        prepared = housing_prepared_splits(spark, data_dir)
        fit = lambda: MinMaxScaler.fit(prepared.where("split = 'train'"), ["bathrooms", "tax_value"]).table(spark)
        return MinMaxScaler.read(written_table(spark, "housing_scaled_range", _inputs(data_dir), fit)).transform(prepared)

    scaled = written_table(spark, "housing_scaled_splits", _inputs(data_dir), build, partition_by=["split"])
    return scaled.select("id", "split", "bathrooms", "tax_value")


# ---------------------------------------------------------------- statistics and models

def housing_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.corr_matrix(housing_snapshot(spark, data_dir), CORR_COLUMNS)


def significant_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.significant_correlations(housing_snapshot(spark, data_dir), CORR_COLUMNS, 0.05)


def logerror_correlation_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.corr_with_target(housing_snapshot(spark, data_dir), CORR_COLUMNS, "logerror")


def _ols(spark, data_dir):
    snap = housing_snapshot(spark, data_dir)
    rows = regression.complete_rows(snap, ["tax_value", *OLS_FEATURES])
    return rows, regression.LinearModel.fit(rows, OLS_FEATURES, "tax_value")


def tax_value_ols_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    _, model = _ols(spark, data_dir)
    return model.table(spark)


def tax_value_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, model = _ols(spark, data_dir)
    return rows.select("id", "tax_value", model.predict(rows).alias("yhat")).withColumn(
        "residual", F.col("tax_value") - F.col("yhat"))


def tax_value_model_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, model = _ols(spark, data_dir)
    return regression.regression_errors(rows.withColumn("__yhat", model.predict(rows)), "tax_value", "__yhat")


def housing_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression.feature_selection(housing_snapshot(spark, data_dir), SELECTION_FEATURES, "tax_value", 2)


LEADERBOARD_EXCLUDE = ["id", "parcelid", "tax_value", "structuretaxvaluedollarcnt", "landtaxvaluedollarcnt", "taxamount"]


def housing_regressor_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    from tabprep.operators.models import regressor_leaderboard

    snap = housing_snapshot(spark, data_dir).where(F.col("tax_value").isNotNull())
    features = numeric_columns(snap, exclude=LEADERBOARD_EXCLUDE)
    return regressor_leaderboard(snap, "id", features, "tax_value", seed=42)


__all__ = [n for n in dir() if not n.startswith("_")] + ["DESCRIPTION_COLUMNS"]


def housing_split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share of rows per split of the prepared housing data, to check
    the split proportions on new data."""
    prepared = housing_prepared_splits(spark, data_dir)
    from pyspark.sql import Window

    counts = prepared.groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"))
    # the window runs over the three split rows only
    total = F.sum("n_rows").over(Window.partitionBy())
    return counts.select("split", "n_rows", (F.col("n_rows") / total).alias("share"))


def tax_value_residual_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residuals of the least-squares tax_value model against fitted values,
    as a 10 x 10 grid of counts (the numbers behind a residual plot)."""
    res = tax_value_residuals(spark, data_dir)
    return distributions.scatter_bins(res, "yhat", "residual", 10, x_name="fitted_bin", y_name="residual_bin")
