"""Clustering, tests of means and stored jobs against values computed another way."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabprep.operators import models
from tabprep.operators.stats import two_group_test
from tabprep.plans import housing
from tabprep.plans.housing_snapshot import housing_snapshot


def best_inertia(x, k, restarts=15):
    """Lowest of several plain k-means runs, each started from spread-out rows."""
    rng, best = np.random.default_rng(k), np.inf
    for _ in range(restarts):
        c = x[[rng.integers(len(x))]]
        while len(c) < k:
            d = ((x[:, None] - c) ** 2).sum(2).min(1)
            c = np.vstack([c, x[rng.choice(len(x), p=d / d.sum())]])
        for _ in range(50):
            near = ((x[:, None] - c) ** 2).sum(2).argmin(1)
            c = np.array([x[near == i].mean(0) if (near == i).any() else c[i] for i in range(k)])
        best = min(best, ((x[:, None] - c) ** 2).sum(2).min(1).sum())
    return best


def test_unequal_variances_take_the_welch_test(spark):
    values = {"a": [9.0, 11.0] * 10 + [10.0], "b": [0.0, 40.0] * 10 + [20.0]}
    df = spark.createDataFrame([(g, v) for g, vs in values.items() for v in vs], "g string, v double")
    r = two_group_test(df, "v", F.col("g"), "a", "b").first()
    # Variances 1 and 400, 21 rows each.
    assert not r.equal_var
    assert r.t == pytest.approx(-10 / (401 / 21) ** 0.5)
    assert r.df == pytest.approx(401**2 * 20 / (1 + 400**2))


def test_snapshot_jobs_against_pandas(spark, sf):
    snap = housing_snapshot(spark, sf).toPandas()
    for r in housing.logerror_correlation_table(spark, sf).collect():
        name = next(v for v in r if isinstance(v, str))
        want = snap[name].astype(float).corr(snap["logerror"])
        assert any(isinstance(v, float) and v == pytest.approx(want, abs=1e-9) for v in r) or np.isnan(want), name
    for r in housing.approx_county_medians(spark, sf).collect():
        group = snap[snap.fips.isna() if r.fips is None else snap.fips == r.fips]
        for c, median in (("tax_value", r.median_tax_value), ("logerror", r.median_logerror)):
            assert abs((group[c].dropna() <= median).mean() - 0.5) < 0.02 + 1 / len(group)


def test_fits_read_rows_in_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(models, "TASK_ROWS", 100)
    df = spark.range(1000, numPartitions=1).selectExpr("id", "id % 7 as a", "id * 2.0 as y")
    data, _ = models._prepared(df, "id", ["a"], [], "y", "double", 42)
    sizes = [r["count"] for r in data.groupBy(F.spark_partition_id()).count().collect()]
    data.unpersist()
    assert sum(sizes) == 1000 and max(sizes) < 200
