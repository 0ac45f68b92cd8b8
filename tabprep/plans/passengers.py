"""Passenger jobs: missing-value reports, preparation, upper outliers,
descriptions, survival profile and a classifier comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.functions.columns import numeric_columns, set_key
from tabprep.operators import clean, distributions, profile
from tabprep.operators.models import classifier_leaderboard
from tabprep.session import written_table
from tabprep.sources.tables import read_table, table_file

REDUNDANT = ["class", "embark_town"]


def passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return set_key(read_table(spark, data_dir, "passengers"), "passenger_id")


def passengers_missing_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.nulls_by_col(passengers(spark, data_dir))


def passengers_missing_by_row(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.nulls_by_row(passengers(spark, data_dir), "passenger_id")


def passengers_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    df = passengers(spark, data_dir)
    return profile.describe(df, numeric_columns(df))


def passengers_data_prep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the redundant class and embark_town, then sparse columns (0.5) and rows (0.75)."""
    return clean.data_prep(passengers(spark, data_dir), REDUNDANT, 0.5, 0.75)


def passengers_upper_outliers(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """Excess above the upper IQR fence per numeric column, summarised; the
    table with ``<column>_outliers`` columns appended is written beside it."""
    df = passengers(spark, data_dir)
    cols = numeric_columns(df)
    with_excess = clean.add_upper_outlier_columns(df, cols, 1.5, "_outliers")
    if write:
        written_table(spark, "passengers_upper_outliers", [table_file(data_dir, "passengers")], lambda: with_excess)
    return clean.outlier_report(with_excess, [c + "_outliers" for c in cols], cols)


def fare_box_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.box_stats(passengers(spark, data_dir), ["fare"], by=["pclass"]).drop("column_name")


def survival_by_class_and_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    df = passengers(spark, data_dir)
    return df.groupBy("pclass", "sex").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("survived") == 1).alias("n_survived"),
        F.avg("age").alias("mean_age"), F.avg("fare").alias("mean_fare"),
    ).select("pclass", "sex", "n", "n_survived", (F.col("n_survived") / F.col("n")).alias("survival_rate"),
             "mean_age", "mean_fare")


def passengers_classifier_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    df = passengers(spark, data_dir)
    numeric = [c for c in numeric_columns(df) if c != "survived"]
    text = [c for c in ["sex", "embarked", "class", "deck", "embark_town"] if c in df.columns]
    return classifier_leaderboard(df, "passenger_id", numeric, text, "survived", seed=42)
