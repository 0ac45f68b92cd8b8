"""Hand-computed cases for the operators, on small tables the tests build."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabprep.functions import quantiles as Q
from tabprep.functions.binning import cut
from tabprep.functions.columns import mark_categorical
from tabprep.functions.distributions import t_two_sided_p
from tabprep.functions.split import split_label
from tabprep.operators import clean, distributions, profile, regression, stats
from tabprep.operators.features import MinMaxScaler, one_hot
from tabprep.operators.relational import latest_per_key


def col_df(spark, values, name="x", typ="double"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"k long, {name} {typ}")


def test_quartiles_fences_and_excess(spark):
    df = col_df(spark, [1.0, 2.0, 3.0, 4.0, 100.0, None])
    q = Q.collect_quantiles(df, ["x"], [0.25, 0.75])["x"]
    assert q == [2.0, 4.0]
    q1, q3, lo, hi = clean.iqr_fences(df, ["x"])["x"]
    assert (lo, hi) == (-1.0, 7.0)
    kept = sorted(r.x for r in clean.remove_outliers(df, ["x"]).collect())
    assert kept == [1.0, 2.0, 3.0, 4.0]
    ex = clean.add_upper_outlier_columns(df, ["x"]).orderBy("k").select("x_outliers").collect()
    assert [r[0] for r in ex] == [0.0, 0.0, 0.0, 0.0, 93.0, None]


def test_outlier_on_fence_is_dropped_but_whisker_keeps_it(spark):
    df = col_df(spark, [1.0, 2.0, 3.0, 4.0, 7.0])
    assert sorted(r.x for r in clean.remove_outliers(df, ["x"]).collect()) == [1.0, 2.0, 3.0, 4.0]
    box = distributions.box_stats(df, ["x"]).first()
    assert box.upper_whisker == 7.0 and box.n_high_outliers == 0


def test_zero_iqr_keeps_nothing(spark):
    df = col_df(spark, [5.0, 5.0, 5.0, 5.0, 9.0])
    assert clean.remove_outliers(df, ["x"]).count() == 0


def test_thresholds_round_half_to_even():
    assert [clean.round_half_even(5 * 0.5), clean.round_half_even(7 * 0.5), clean.round_half_even(6 * 0.75)] == [2, 4, 4]


def test_median_fill_learned_on_train(spark):
    train = col_df(spark, [1.0, 2.0, 3.0, 4.0, None])
    imp = clean.MedianImputer.fit(train, ["x"])
    assert imp.medians["x"] == 2.5
    test = col_df(spark, [None, 10.0])
    assert [r.x for r in imp.transform(test).orderBy("k").collect()] == [2.5, 10.0]


def test_bin_conventions(spark):
    df = col_df(spark, [0.0, 1.0, 2.0, 5.0, 10.0])
    h = distributions.histogram(df, ["x"], 10).orderBy("bin").collect()
    assert [r.n for r in h] == [1, 1, 1, 0, 0, 1, 0, 0, 0, 1]
    v = profile.value_counts_binned(df, "x", 10).collect()
    assert [r.n for r in v] == [2, 1, 0, 0, 1, 0, 0, 0, 0, 1]


def test_cut_is_right_closed(spark):
    df = col_df(spark, [0.0, 1.0, 40.0, 41.0, 80.0, 81.0])
    out = df.orderBy("k").select(cut(F.col("x"), [0, 40, 80], ["first", "second"]).alias("b")).collect()
    assert [r.b for r in out] == [None, "first", "first", "second", "second", None]


def test_hash_split_sizes_on_orders(spark, sf):
    orders = spark.read.parquet(f"{sf}/orders.parquet")
    counts = {r.s: r["count"] for r in orders.select(split_label("o_orderkey", 123).alias("s")).groupBy("s").count().collect()}
    assert counts == {"train": 8399, "validate": 3547, "test": 3054}


def test_split_does_not_depend_on_partitioning(spark):
    df = spark.range(5000).withColumnRenamed("id", "key")
    a = df.select("key", split_label("key", 7).alias("s"))
    b = df.repartition(13).select("key", split_label("key", 7).alias("s"))
    assert sorted(a.collect()) == sorted(b.collect())


def test_minmax_scaling(spark):
    train = col_df(spark, [10.0, 20.0])
    sc = MinMaxScaler.fit(train, ["x"])
    assert sc.transform(col_df(spark, [25.0])).first().x == 1.5
    flat = MinMaxScaler.fit(col_df(spark, [5.0, 5.0]), ["x"])
    assert [r.x for r in flat.transform(col_df(spark, [5.0, 5.0])).collect()] == [0.0, 0.0]


def test_one_hot_missing_gives_zeros(spark):
    df = spark.createDataFrame([(0, "M"), (1, "F"), (2, None)], "k long, g string")
    out = one_hot(df, "g", normalize=False).orderBy("k").collect()
    assert [r.g_F for r in out] == [0, 1, 0]
    assert [r.g_M for r in out] == [1, 0, 0]


def test_latest_keeps_ties_and_cutoff_applies_after(spark):
    import datetime as d
    from tabprep.plans.housing_snapshot import latest_sale_records

    rows = [(1, 1, 0.1, d.date(2017, 5, 1)), (2, 1, 0.2, d.date(2017, 5, 1)), (3, 1, 0.3, d.date(2017, 4, 1)),
            (4, 2, 0.4, d.date(2017, 11, 1)), (5, 2, 0.5, d.date(2018, 2, 1)), (1, 1, 0.1, d.date(2017, 5, 1))]
    preds = spark.createDataFrame(rows, "id long, parcelid long, logerror double, transactiondate date")
    got = sorted(r.id for r in latest_sale_records(preds, d.date(2017, 12, 31)).collect())
    assert got == [1, 2]
    assert sorted(r.id for r in latest_per_key(preds.dropDuplicates(), "parcelid", "transactiondate").collect()) == [1, 2, 5]


def test_regression_errors(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0), (4.0, 5.0)], "y double, p double")
    r = regression.regression_errors(df, "y", "p").first()
    assert r.sse == pytest.approx(2)
    assert r.ess == pytest.approx(28 / 3)
    assert r.tss == pytest.approx(34 / 3)
    assert r.mse == pytest.approx(2 / 3)
    assert r.baseline_sse == pytest.approx(14 / 3)
    assert r.r2 == pytest.approx(4 / 7)
    assert r.better is True


def test_levene_and_t_tests(spark):
    rows = [(v, "a") for v in [1.0, 2.0, 3.0, 4.0]] + [(v, "b") for v in [2.0, 4.0, 6.0, 8.0]]
    df = spark.createDataFrame(rows, "x double, g string")
    r = stats.two_group_test(df, "x", F.col("g"), "a", "b").first()
    assert r.levene_f == pytest.approx(2.4)
    assert r.t == pytest.approx(-math.sqrt(3))
    assert r.equal_var is True and r.df == pytest.approx(6)
    welch_df = spark.createDataFrame([(1.0,)], "x double").select(
        t_two_sided_p(F.lit(-math.sqrt(3)), F.lit(75 / 17)).alias("p")).first().p
    assert 0 < welch_df < 1


def test_spearman_average_ranks(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0), (2.0, 2.0), (3.0, 4.0)], "a double, b double")
    r = stats.spearman(df, "a", "b").first()
    assert r.rho == pytest.approx(3 / math.sqrt(10))
    assert r.n == 4


@pytest.mark.parametrize("buckets", [4, 1024])
def test_average_ranks_match_pandas(spark, monkeypatch, buckets):
    monkeypatch.setattr(stats, "RANK_BUCKETS", buckets)
    rng = np.random.default_rng(7)
    vals = np.round(rng.normal(size=5000), 1).tolist() + [float("inf"), float("-inf"), float("inf")]
    df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "x double")
    got = {r.value: r.rank for r in stats.average_ranks(df, "x").collect()}
    ref = pd.Series(vals).rank(method="average")
    want = dict(zip(vals, ref))
    assert set(got) == set(want)
    for v, rk in want.items():
        assert got[v] == pytest.approx(rk)


def test_average_ranks_without_finite_values(spark):
    empty = spark.createDataFrame([(None,)], "x double")
    assert stats.average_ranks(empty, "x").count() == 0
    infs = spark.createDataFrame([(float("inf"),), (float("-inf"),), (float("inf"),)], "x double")
    got = {r.value: r.rank for r in stats.average_ranks(infs, "x").collect()}
    assert got == {float("-inf"): 1.0, float("inf"): 2.5}


def test_t_p_values_closed_forms(spark):
    row = spark.range(1).select(
        t_two_sided_p(F.lit(1.0), F.lit(1.0)).alias("a"),
        t_two_sided_p(F.lit(math.sqrt(2)), F.lit(2.0)).alias("b")).first()
    assert row.a == pytest.approx(0.5)
    assert row.b == pytest.approx(1 - 1 / math.sqrt(2))


def test_bracket_quantiles_match_numpy(spark, monkeypatch):
    monkeypatch.setattr(Q, "DIRECT_LIMIT", 0)
    rng = np.random.default_rng(3)
    vals = np.round(rng.standard_cauchy(60000), 3)
    grp = rng.integers(0, 3, 60000)
    df = spark.createDataFrame([(int(g), float(v)) for g, v in zip(grp, vals)], "g int, x double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.999, 1.0]
    got = {(r.g, r.prob): r.value for r in Q.quantiles(df, ["x"], probs, by=["g"], accuracy=1000).collect()}
    for g in range(3):
        ref = np.quantile(vals[grp == g], probs)
        for p, v in zip(probs, ref):
            assert got[(g, p)] == pytest.approx(v, rel=1e-12, abs=1e-12)


@pytest.mark.parametrize("few_brackets", [True, False])
def test_narrowed_brackets_match_numpy(spark, monkeypatch, few_brackets):
    # a tiny threshold makes every bracket "wide", so the narrowing passes run
    monkeypatch.setattr(Q, "DIRECT_LIMIT", 0)
    monkeypatch.setattr(Q, "REFINE_ROWS", 20)
    monkeypatch.setattr(Q, "REFINE_GRID", 50)
    if not few_brackets:
        monkeypatch.setattr(Q, "MAX_BRACKET_ROWS", 1)
    rng = np.random.default_rng(5)
    n = 40000
    vals = np.round(rng.normal(size=n), 1)  # many ties
    vals[:300] = np.round(rng.standard_cauchy(300), 2)
    grp = rng.integers(0, 2, n).astype(object)
    grp[rng.random(n) < 0.3] = None  # a NULL group key is a group too
    df = spark.createDataFrame([(g if g is None else int(g), float(v)) for g, v in zip(grp, vals)],
                               "g int, x double")
    probs = [0.0, 0.01, 0.25, 0.5, 0.9, 1.0]
    got = {(r.g, r.prob): r.value for r in Q.quantiles(df, ["x"], probs, by=["g"], accuracy=500).collect()}
    for g in (0, 1, None):
        mask = np.array([x == g if g is not None else x is None for x in grp])
        ref = np.quantile(vals[mask], probs)
        for p, v in zip(probs, ref):
            assert got[(g, p)] == pytest.approx(v, rel=1e-12, abs=1e-12)


def test_approx_quantiles_rank_error(spark):
    vals = list(range(20000))
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    got = {r.prob: r.value for r in Q.quantiles(df, ["x"], [0.25, 0.5], method="approx").collect()}
    for p, v in got.items():
        assert abs(v - p * len(vals)) <= 0.001 * len(vals)


def test_ols_matches_numpy(spark):
    rng = np.random.default_rng(1)
    X = rng.normal(size=(500, 3))
    y = 3 + X @ np.array([1.5, -2.0, 0.25]) + rng.normal(scale=0.1, size=500)
    df = spark.createDataFrame([(float(a), float(b), float(c), float(t)) for (a, b, c), t in zip(X, y)], "a double, b double, c double, y double")
    m = regression.LinearModel.fit(df, ["a", "b", "c"], "y")
    ref = np.linalg.lstsq(np.column_stack([np.ones(500), X]), y, rcond=None)[0]
    assert [m.intercept, m.coefficients["a"], m.coefficients["b"], m.coefficients["c"]] == pytest.approx(list(ref), rel=1e-8)


def test_feature_selectors_disagree_on_planted_signal(spark):
    rng = np.random.default_rng(5)
    n = 2000
    x1 = rng.normal(scale=100, size=n)
    x2 = rng.integers(0, 17, n).astype(float)
    x3 = rng.normal(size=n)
    y = 2 * x1 - 5 * x2 + rng.normal(size=n)
    df = spark.createDataFrame([tuple(map(float, r)) for r in zip(x1, x2, x3, y)], "x1 double, x2 double, x3 double, y double")
    out = {(r.method, r.feature): r.selected for r in regression.feature_selection(df, ["x1", "x2", "x3"], "y", 1).collect()}
    assert out[("kbest", "x1")] and out[("rfe", "x2")]


def test_nulls_reports_and_sparse_drops(spark):
    # made-up rows with planted missing values
    df = spark.createDataFrame([(1, None, "a"), (2, 2.0, None), (3, None, None), (4, 4.0, "d")], "k long, x double, s string")
    by_col = {r.column_name: (r.num_rows_missing, r.percent_rows_missing) for r in profile.nulls_by_col(df).collect()}
    assert by_col == {"k": (0, 0.0), "x": (2, 50.0), "s": (2, 50.0)}
    by_row = [(r.k, r.num_cols_missing) for r in profile.nulls_by_row(df, "k").collect()]
    assert by_row == [(3, 2), (1, 1), (2, 1), (4, 0)]
    assert clean.drop_sparse_columns(df, 0.75).columns == ["k"]
    assert sorted(r.k for r in clean.drop_sparse_rows(df, 0.75).collect()) == [1, 2, 4]


def test_empty_and_constant_inputs(spark):
    empty = spark.createDataFrame([], "k long, x double")
    assert profile.describe(empty, ["x"]).first()["count"] == 0
    const = col_df(spark, [3.0, 3.0, 3.0])
    h = distributions.histogram(const, ["x"], 5).orderBy("bin").collect()
    assert sum(r.n for r in h) == 3 and h[0].lower == 2.5
    r = stats.pearson_pairs(const.withColumn("y", F.col("x") * 2), [("x", "y")]).first()
    assert r.r is None and r.p is None


def test_dotted_column_names(spark):
    from tabprep.functions.columns import normalize_column_names

    df = spark.createDataFrame([(1.0, 2.0)], "`Petal.Length` double, `Petal.Width` double")
    assert profile.describe(df, ["Petal.Length"]).first().column_name == "Petal.Length"
    assert normalize_column_names(df).columns == ["petal_length", "petal_width"]


def test_split_sizes_and_residual_grid(spark, sf):
    from tabprep.plans import housing

    sizes = {r.split: r for r in housing.housing_split_sizes(spark, sf).collect()}
    assert sum(r.n_rows for r in sizes.values()) == housing.housing_prepared_splits(spark, sf).count()
    for name, share in (("test", 0.20), ("validate", 0.24), ("train", 0.56)):
        assert abs(sizes[name].share - share) < 0.03
    grid = housing.tax_value_residual_bins(spark, sf)
    assert grid.agg(F.sum("n")).first()[0] == housing.tax_value_residuals(spark, sf).count()


def test_summary_names_bins_and_counts_categories(spark):
    df = spark.createDataFrame([(i, float(i % 2 * 10), i % 3, None) for i in range(12)], "id long, x double, code int, t string")
    rows = profile.summarize(mark_categorical(df, ["code"]), "id", bins=2).collect()
    part = lambda name: {(r.column_name, r.item): r.value for r in rows if r.section == name}
    assert part("binned_counts") == {("x", "(-0.01, 5.0]"): "6", ("x", "(5.0, 10.0]"): "6"}
    assert part("value_counts") == {("code", str(k)): "4" for k in range(3)}
    assert "code" not in {c for c, _ in part("describe")} and part("missing_by_column")["t", "num_missing"] == "12"
