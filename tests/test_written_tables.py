"""Written tables follow their inputs and recover from failed runs; edge cases of reports."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tabprep.operators import distributions
from tabprep.operators.regression import select_kbest
from tabprep.plans import iris, passengers
from tabprep.session import is_complete, table_path, usable_path, written_table


def test_changed_input_behind_a_uri_is_rebuilt(spark, tmp_path):
    src = f"file://{tmp_path}/in"
    build = lambda: spark.read.parquet(src)
    spark.range(10).write.parquet(src)
    assert written_table(spark, "uri_case", [src], build).count() == 10
    spark.range(10, 15).write.mode("append").parquet(src)
    assert written_table(spark, "uri_case", [src], build).count() == 15


def test_partial_copy_is_rebuilt_once_and_errors_surface(spark, tmp_path):
    src = str(tmp_path / "in")
    spark.range(3).write.parquet(src)
    built = []
    with pytest.raises(ZeroDivisionError):
        written_table(spark, "partial_case", [src], lambda: 1 / 0)
    path = table_path(spark, "partial_case", src)
    spark.range(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)
    assert not is_complete(spark, path)
    for _ in range(3):
        assert written_table(spark, "partial_case", [src], lambda: built.append(1) or spark.range(7)).count() == 7
    assert len(built) == 1


@pytest.mark.parametrize("job, source, tables", [
    (iris.iris_segmentation, "iris", ["iris_segments_centroids", "iris_segments_assignments"]),
    (iris.iris_cluster_train_apply, "iris", ["iris_train_clusters_centroids", "iris_train_clusters_assignments"]),
    (passengers.passengers_upper_outliers, "passengers", ["passengers_upper_outliers"]),
])
def test_tables_beside_a_result_recover_from_a_write_that_was_cut_short(spark, data_root, tmp_path, job, source, tables):
    rows = spark.read.parquet(f"{data_root}/sf0.001/{source}.parquet")
    rows.write.parquet(f"{tmp_path}/{source}.parquet")
    for name in tables:
        path = table_path(spark, name, f"{tmp_path}/{source}.parquet")
        spark.range(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)
    first = sorted(map(repr, job(spark, str(tmp_path)).collect()))
    for name in tables:
        path = usable_path(spark, table_path(spark, name, f"{tmp_path}/{source}.parquet"))
        assert path.endswith("-1") and is_complete(spark, path) and spark.read.parquet(path).columns != ["id"]
    assert sorted(map(repr, job(spark, str(tmp_path)).collect())) == first


def test_partitioned_table_without_rows_keeps_its_columns(spark, tmp_path):
    src = str(tmp_path / "in")
    spark.range(3).write.parquet(src)
    empty = spark.range(3).withColumn("split", F.lit("a")).where("id > 5")
    for _ in range(2):
        t = written_table(spark, "empty_case", [src], lambda: empty, partition_by=["split"])
        assert set(t.columns) == {"id", "split"} and t.count() == 0


def test_density_has_every_group(spark):
    df = spark.range(24_000).select((F.col("id") % 12_000).alias("g"), F.col("id").cast("double").alias("x"))
    out = distributions.density_by_group(df, "x", "g", "g", grid=2)
    assert out.select("g").distinct().count() == 12_000


def test_grid_without_usable_rows_keeps_its_columns(spark):
    df = spark.createDataFrame([(None, 1.0, 2.0)], "x double, y double, h double")
    out = distributions.scatter_bins(df, "x", "y", hue="h", facet=F.lit("a"), facet_name="band")
    assert out.columns == ["band", "x_bin", "y_bin", "n", "mean_h"] and out.count() == 0


def test_constant_feature_ranks_last():
    import numpy as np

    class Moments:
        columns, n = ["a", "b", "y"], 10
        cov = np.array([[0.0, 0.0, 0.0], [0.0, 2.0, 1.0], [0.0, 1.0, 2.0]])

    chosen, scores = select_kbest(Moments, ["a", "b"], "y", 1)
    assert chosen == ["b"] and np.isnan(scores["a"])


def test_partitioned_table_is_written_with_its_folders_open(spark, tmp_path, monkeypatch):
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before, during = spark.conf.get(setting), []
    write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda w, *a, **k: during.append(int(spark.conf.get(setting))) or write(w, *a, **k))
    got = written_table(spark, "folders_case", [str(tmp_path)], lambda: spark.range(30).selectExpr("id", "id % 3 as part"), partition_by=["part"])
    assert during[-1] >= 3 and spark.conf.get(setting) == before
    assert sorted(map(tuple, got.collect())) == [(i, i % 3) for i in range(30)]
