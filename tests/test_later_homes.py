"""What is learned from some homes and applied to others, against plain Python."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabprep.operators.preparation import Preparation
from tabprep.plans import housing, housing_later
from tabprep.plans.housing_snapshot import housing_snapshot


def scores(pdf):
    """Score the later rows of the snapshot by hand."""
    new = pdf.transactiondate.map(str) >= "2017-10-01"
    old, later, fences = pdf[~new], pdf[new], {}
    for c in ["bedrooms", "bathrooms", "area", "tax_value"]:
        q1, q3 = old[c].quantile([0.25, 0.75])
        fences[c] = (q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
        old = old[(old[c] > fences[c][0]) & (old[c] < fences[c][1])]
    features = ["area", "bedrooms", "bathrooms"]
    design = lambda d: np.column_stack([np.ones(len(d)), *[d[f] for f in features]])
    beta = np.linalg.lstsq(design(old), old.tax_value, rcond=None)[0]
    out = later[["id"]].copy()
    out["in_range"] = np.all([(later[c] > lo) & (later[c] < hi) for c, (lo, hi) in fences.items()], axis=0)
    out["year_built"] = later.year_built.fillna(old.year_built.median())
    for c in ["bathrooms", "tax_value"]:
        out[f"{c}_scaled"] = (later[c] - old[c].min()) / (old[c].max() - old[c].min())
    out["predicted_value"] = design(later) @ beta
    return out.sort_values("id").reset_index(drop=True)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_new_sales_are_scored_as_by_hand(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    want = scores(housing_snapshot(spark, d).toPandas())
    got = housing_later.housing_score_new_sales(spark, d).toPandas().sort_values("id").reset_index(drop=True)
    assert got.id.tolist() == want.id.tolist() and got.in_range.tolist() == want.in_range.tolist()
    for c in want.columns[2:]:
        assert np.allclose(got[c].astype(float), want[c].astype(float), rtol=1e-7, equal_nan=True), c


def test_later_sales_teach_nothing(spark, sf):
    snap = housing_snapshot(spark, sf)
    old = snap.where("transactiondate < '2017-10-01'")
    learned = housing_later.learn_from_sales(old)
    stored = Preparation.read(learned.table(spark))
    assert stored == learned
    new = snap.where("transactiondate >= '2017-10-01'")
    changed = new.withColumns({c: F.col(c) * 50 for c in ("area", "tax_value")}).withColumn("year_built", F.lit(None).cast("double"))
    got = stored.apply(changed)
    assert got.count() == new.count() and Preparation.read(learned.table(spark)) == learned
    assert {r.year_built for r in got.select("year_built").distinct().collect()} == {learned.medians["year_built"]}
    assert got.agg(F.max("tax_value_scaled")).first()[0] > 1 and got.where("in_range").count() < new.count() / 100


def test_nothing_is_learned_from_no_rows(spark, sf):
    snap = housing_snapshot(spark, sf)
    learned = Preparation.read(housing_later.learn_from_sales(snap.where("id < 0")).table(spark))
    row = learned.apply(snap.where("bedrooms is not null and year_built is null")).first()
    assert (row.in_range, row.year_built, row.bathrooms_scaled, row.predicted_value) == (False, None, None, None)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_home_clusters_come_from_train_rows(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    clusters, centroids = housing_later.home_clusters(spark, d)
    cents = centroids.orderBy("cluster").toPandas()
    assert (cents.tax_value_scaled.diff().dropna() > 0).all()
    homes = housing.housing_scaled_splits(spark, d).join(clusters.drop("split"), "id").toPandas()
    c, x = cents[["tax_value_scaled", "bathrooms_scaled"]].to_numpy(), homes[["tax_value", "bathrooms"]].to_numpy()
    far = ((x[:, None] - c) ** 2).sum(axis=2)
    assert (np.take_along_axis(far, homes.cluster.to_numpy()[:, None], 1)[:, 0] <= far.min(axis=1) + 1e-12).all()
    train = homes.split == "train"
    assert np.allclose(homes[train].groupby("cluster")[["tax_value", "bathrooms"]].mean(), c, atol=2e-3)
    best = min(lloyd(x[train], 3, seed) for seed in range(10))
    assert far[train].min(axis=1).sum() <= 1.005 * best
    tests = housing_later.housing_cluster_logerror_tests(spark, d).collect()
    assert len(tests) == 9 and len({(r.split, r.cluster_a, r.n_a, r.mean_a) for r in tests}) == 6


def lloyd(x, k, seed):
    c = x[np.random.default_rng(seed).choice(len(x), k, replace=False)]
    for _ in range(200):
        near = ((x[:, None] - c) ** 2).sum(2).argmin(1)
        c = np.array([x[near == i].mean(0) if (near == i).any() else c[i] for i in range(k)])
    return ((x[:, None] - c) ** 2).sum(2).min(1).sum()


def test_cluster_models_equal_least_squares(spark, sf):
    clusters, _ = housing_later.home_clusters(spark, sf)
    homes = housing.housing_prepared_splits(spark, sf).join(clusters.drop("split"), "id").toPandas()
    homes = homes.dropna(subset=["logerror", "area"])
    train = homes.split == "train"
    design = np.column_stack([np.ones(len(homes)), *[homes[c] for c in housing_later.MODEL_FEATURES], homes.cluster == 1, homes.cluster == 2]).astype(float)
    got = {(r.split, r.model): r for r in housing_later.logerror_cluster_model(spark, sf).collect()}
    assert len(got) == 9
    for model, width in (("baseline", 1), ("features", 5), ("features_clusters", 7)):
        a = design[:, :width] / np.abs(design[:, :width]).max(axis=0)
        left = (homes.logerror - a @ np.linalg.lstsq(a[train], homes.logerror[train], rcond=None)[0]) ** 2
        for split, sse in left.groupby(homes.split).sum().items():
            assert got[split, model].sse == pytest.approx(sse, rel=1e-6)
            assert got[split, model].better == (got[split, model].sse < got[split, "baseline"].sse)
    assert got["train", "features_clusters"].sse <= got["train", "features"].sse <= got["train", "baseline"].sse


def test_homes_get_their_clusters_without_a_shuffle(spark, sf, capsys):
    homes, _ = housing_later.clustered_homes(spark, sf)
    homes.explain()
    assert "Exchange" not in capsys.readouterr().out
    stored, _ = housing_later.home_clusters(spark, sf)
    assert sorted(homes.select("id", "split", "cluster").collect()) == sorted(stored.collect())
