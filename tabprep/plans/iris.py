"""Flower jobs: species profile and k-means segmentation of petal size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.functions.columns import normalize_column_names
from tabprep.operators.cluster import Centroids, kmeans_elbow, kmeans_fit
from tabprep.operators.features import MinMaxScaler, add_split
from tabprep.operators.profile import group_profile
from tabprep.session import written_table
from tabprep.sources.tables import read_table, table_file

FEATURES = ["petal_length", "petal_width"]
MEASURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
SPLIT_SEED = 123


def flowers(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_column_names(read_table(spark, data_dir, "iris"))


def _used(spark, data_dir):
    df = flowers(spark, data_dir)
    return df.where(F.col("petal_length").isNotNull() & F.col("petal_width").isNotNull())


def iris_species_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    df = flowers(spark, data_dir).where(F.col("species").isNotNull())
    return group_profile(df, "species", MEASURES)


def iris_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _used(spark, data_dir)
    scaler = MinMaxScaler.fit(rows, FEATURES)
    return kmeans_elbow(scaler.transform(rows).select(*FEATURES), FEATURES, range(1, 15))


def _clusters(spark: SparkSession, data_dir: str, name: str, rows: DataFrame, fit_on: DataFrame, k: int = 3) -> DataFrame:
    """``rows`` with their ``cluster_assigned``, from scaling and centroids fitted on the rows ``fit_on``.

    Clusters are numbered by ascending petal length.  The centroids (scaled and in centimetres) are
    written first, then the assignments made from them; ``name`` begins both tables' names.
    """
    source = [table_file(data_dir, "iris")]
    scaled = [f"{f}_scaled" for f in FEATURES]

    def fit() -> DataFrame:
        scaler = MinMaxScaler.fit(fit_on, FEATURES)
        found = kmeans_fit(scaler.transform(fit_on, "_scaled").select(*scaled), scaled, k).table(spark)
        span = {f: (lo or 0.0, (hi - lo) or 1.0 if lo is not None else 1.0) for f, (lo, hi) in scaler.ranges.items()}
        return found.withColumns({
            **{f: F.lit(lo) + F.col(f"{f}_scaled") * width for f, (lo, width) in span.items()},
            **{f"{f}_{end}": F.lit(v).cast("double") for f, r in scaler.ranges.items() for end, v in zip(("min", "max"), r)},
        })

    centroids = written_table(spark, f"{name}_centroids", source, fit)

    def assign() -> DataFrame:
        stored = centroids.orderBy("cluster").collect()
        if not stored:
            return rows.withColumn("cluster_assigned", F.lit(None).cast("int"))
        scaler = MinMaxScaler({f: (stored[0][f"{f}_min"], stored[0][f"{f}_max"]) for f in FEATURES})
        centers = Centroids(scaled, [[r[c] for c in scaled] for r in stored], 0.0)
        return centers.assign(scaler.transform(rows, "_scaled"), "cluster_assigned")

    return written_table(spark, f"{name}_assignments", source, assign)


def iris_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulation of species against k = 3 clusters, which are found without the species."""
    rows = _used(spark, data_dir)
    found = _clusters(spark, data_dir, "iris_segments", rows, rows)
    return found.groupBy("species", F.col("cluster_assigned").alias("cluster")).agg(F.count(F.lit(1)).alias("n"))


def iris_cluster_train_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit scaling and k = 3 centroids on train only; label every split."""
    rows = add_split(_used(spark, data_dir), "flower_id", SPLIT_SEED)
    found = _clusters(spark, data_dir, "iris_train_clusters", rows, rows.where("split = 'train'"))
    return found.groupBy("split", F.col("cluster_assigned").alias("cluster")).agg(F.count(F.lit(1)).alias("n"))
