"""Jobs that learn from some homes and apply what they learned to others: later sales, and splits kept for validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.functions.columns import value
from tabprep.operators.cluster import Centroids, kmeans_fit
from tabprep.operators.features import MinMaxScaler
from tabprep.operators.preparation import Preparation
from tabprep.operators.regression import LinearModel, complete_rows
from tabprep.operators.stats import group_pair_tests
from tabprep.plans.housing import OLS_FEATURES, OUTLIER_COLUMNS, housing_prepared_splits
from tabprep.plans.housing_audit import NEW_SALES
from tabprep.plans.housing_snapshot import HOUSING_TABLES, housing_snapshot
from tabprep.session import written_table
from tabprep.sources.tables import table_file

CLUSTERS = 3
CLUSTER_FEATURES = ["tax_value", "bathrooms"]
MODEL_FEATURES = ["area", "bedrooms", "bathrooms", "tax_value"]


def _inputs(data_dir: str) -> list[str]:
    return [table_file(data_dir, t) for t in HOUSING_TABLES]


# ---------------------------------------------------------------- later sales

def learn_from_sales(old: DataFrame) -> Preparation:
    """Fences, fill value, scaling ranges and value model of earlier sales."""
    return Preparation.learn(old, OUTLIER_COLUMNS, ["year_built"], ["bathrooms", "tax_value"], OLS_FEATURES, "tax_value")


def housing_score_new_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score sales from October 2017 on with what the earlier ones taught.

    The learned numbers are stored once, and the scores are made from the stored table."""
    snap = housing_snapshot(spark, data_dir)
    old = snap.where(F.col("transactiondate") < F.lit(NEW_SALES))
    stored = written_table(spark, "housing_sale_preparation", _inputs(data_dir), lambda: learn_from_sales(old).table(spark))
    new = snap.where(F.col("transactiondate") >= F.lit(NEW_SALES))
    return Preparation.read(stored).apply(new).select(
        "id", "in_range", "year_built", "bathrooms_scaled", "tax_value_scaled", "predicted_value")


# ---------------------------------------------------------------- clusters of homes

def clustered_homes(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The prepared homes with their ``cluster``, and the centroids.

    Scaling and centroids are fitted on train rows and stored; every row then joins its nearest stored
    centroid.  Clusters are numbered by assessed value, then bathrooms.  The cluster follows from the row itself, so
    homes are never shuffled to get theirs.
    """
    prepared = housing_prepared_splits(spark, data_dir)
    train = prepared.where("split = 'train'")
    scaled = [f"{c}_scaled" for c in CLUSTER_FEATURES]

    def fit() -> DataFrame:
        scaler = MinMaxScaler.fit(train, CLUSTER_FEATURES)
        found = kmeans_fit(scaler.transform(train, "_scaled"), scaled, CLUSTERS)
        limits = [F.lit(v).cast("double").alias(f"{c}_{end}") for c, r in scaler.ranges.items() for end, v in zip(("min", "max"), r)]
        return found.table(spark).select("*", *limits)

    centroids = written_table(spark, "home_cluster_centroids", _inputs(data_dir), fit)
    rows = centroids.orderBy("cluster").collect()
    if not rows:
        return prepared.withColumn("cluster", F.lit(None).cast("int")), centroids
    scaler = MinMaxScaler({c: (rows[0][f"{c}_min"], rows[0][f"{c}_max"]) for c in CLUSTER_FEATURES})
    stored = Centroids(scaled, [[r[c] for c in scaled] for r in rows], 0.0)
    return stored.assign(scaler.transform(prepared, "_scaled")).select(*prepared.columns, "cluster"), centroids


def home_clusters(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The written table of each prepared home's cluster, with its split, and the centroids."""
    homes, centroids = clustered_homes(spark, data_dir)
    return written_table(spark, "home_clusters", _inputs(data_dir), lambda: homes.select("id", "split", "cluster")), centroids


def housing_cluster_logerror_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether mean log error differs between every two clusters of homes, in each split."""
    home_clusters(spark, data_dir)
    homes, _ = clustered_homes(spark, data_dir)
    found = group_pair_tests(homes, "logerror", F.col("cluster"), range(CLUSTERS), by=["split"])
    return found.withColumnsRenamed({"a": "cluster_a", "b": "cluster_b"}).drop("levene_f")


def logerror_cluster_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of linear models of log error with and without clusters, beside those of the mean, per split.

    Models are fitted on train rows.  Their coefficients are stored, and the errors computed from the stored ones."""
    home_clusters(spark, data_dir)
    flags = {f"cluster_{k}": (F.col("cluster") == k).cast("int") for k in range(1, CLUSTERS)}
    homes = clustered_homes(spark, data_dir)[0].withColumns(flags)
    homes = complete_rows(homes, ["logerror", *MODEL_FEATURES])
    terms = {"baseline": [], "features": MODEL_FEATURES, "features_clusters": [*MODEL_FEATURES, *flags]}

    def fit() -> DataFrame:
        train = homes.where("split = 'train'")
        rows = []
        for name, features in terms.items():
            model = LinearModel.fit(train, features, "logerror")
            rows += [(name, "intercept", model.intercept), *[(name, c, b) for c, b in model.coefficients.items()]]
        return spark.createDataFrame(rows, "model string, term string, coefficient double")

    stored = written_table(spark, "logerror_models", _inputs(data_dir), fit).collect()
    errors = {}
    for name in terms:
        slopes = {r.term: r.coefficient for r in stored if r.model == name}
        model = LinearModel(slopes.pop("intercept"), slopes)
        errors[name] = F.sum(F.pow(value(homes, "logerror") - model.predict(homes), 2)).alias(name)
    sums = homes.groupBy("split").agg(F.count(F.lit(1)).alias("n"), *errors.values())
    each = F.array(*[F.struct(F.lit(m).alias("model"), F.col(m).alias("sse")) for m in terms])
    return sums.select("split", "n", "baseline", F.inline(each)).select(
        "split", "model", "n", "sse", F.sqrt(F.col("sse") / F.col("n")).alias("rmse"),
        (1 - F.try_divide("sse", "baseline")).alias("r2"), (F.col("sse") < F.col("baseline")).alias("better"))
