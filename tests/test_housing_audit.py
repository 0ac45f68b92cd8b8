"""Checks of the housing tables against reference SQL and plain Python."""

from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabprep.functions.columns import mark_categorical
from tabprep.functions.split import exact_split
from tabprep.operators.clean import drop_keyed_duplicates
from tabprep.operators.profile import repeated_columns, value_distributions
from tabprep.operators.stats import corr_pairs, group_pair_tests, sample_distances, two_group_test
from tabprep.plans import housing_audit
from tabprep.plans.housing_snapshot import housing_snapshot
from tests.oracle import assert_same

FOLDERS = ["odd", "sf0.01"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_jobs_match_reference_sql(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert_same(housing_audit.snapshot_rejected_sales(spark, d), housing_audit.SNAPSHOT_REJECTED_SALES_SQL, d)
    assert_same(housing_audit.parcel_updates_dedup(spark, d), housing_audit.PARCEL_UPDATES_DEDUP_SQL, d)


@pytest.mark.parametrize("folder", FOLDERS)
def test_every_sale_is_in_the_snapshot_or_rejected_once(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    ids = housing_snapshot(spark, d).select("id").union(housing_audit.snapshot_rejected_sales(spark, d).select("id"))
    every = spark.read.parquet(f"{d}/predictions_2017.parquet").select("id").distinct()
    assert ids.count() == ids.distinct().count() == every.count() and ids.exceptAll(every).isEmpty()


def test_rows_that_differ_only_in_the_key_leave_the_smallest(spark):
    rows = [(3, "a", None, 0.0), (1, "a", None, -0.0), (2, "A", None, 0.0), (4, "a", "", 0.0), (5, None, None, None), (6, None, None, None), (5, None, None, None)]
    df = spark.createDataFrame(rows, "k int, a string, b string, x double").repartition(4)
    once = drop_keyed_duplicates(df, "k")
    assert sorted(r.k for r in once.collect()) == [1, 2, 4, 5]
    assert sorted(r.k for r in drop_keyed_duplicates(once, "k").collect()) == [1, 2, 4, 5]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distributions_equal_pandas(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    snap = housing_snapshot(spark, d)
    pdf, got = snap.toPandas(), housing_audit.snapshot_distributions(spark, d).toPandas().groupby("column_name")
    texts = [f.name for f in snap.schema if f.dataType.simpleString() == "string"]
    seen = set(got.groups)
    for c in pdf.columns:
        present = pdf[c].dropna()
        if c in ("id", "parcelid") or present.empty:
            assert c not in seen
            continue
        part = got.get_group(c)
        if c in (*texts, "transactiondate", "fips", "year_built"):
            want = present.map(lambda v: str(int(v)) if c in ("fips", "year_built") else str(v)).value_counts()
            assert dict(zip(part.value, part.n)) == want.to_dict()
        else:
            lo, hi = Fraction(float(present.min())), Fraction(float(present.max()))
            place = [5 if hi == lo else max(1, -((lo - Fraction(float(v))) * 10 // (hi - lo))) for v in present]
            assert part.sort_values("bin").n.tolist() == np.bincount(place, minlength=11)[1:].tolist(), c


def test_marking_a_number_as_category_counts_its_values(spark):
    df = spark.createDataFrame([(1, 0.5), (2, 10.0), (3, 10.0), (4, None)], "id int, x double")
    bins = value_distributions(df, exclude=["id"]).collect()
    assert len(bins) == 10 and sum(r.n for r in bins) == 3
    assert {(r.value, r.n) for r in value_distributions(mark_categorical(df, ["x"]), exclude=["id"]).collect()} == {("0.5", 1), ("10", 2)}


def test_exact_split_sizes_and_repeatability(spark, monkeypatch):
    monkeypatch.setattr("tabprep.functions.split.SORTED_ROWS", 3)
    for n in (0, 1, 2, 200, 5001):
        df = spark.range(n).withColumn("other", F.rand())
        split = lambda d: {r.id: r.split for r in exact_split(d, "id", 123, housing_audit.exact_sizes).collect()}
        got = split(df)
        assert got == split(df.orderBy("other").repartition(7)) and len(got) == n
        counts = pd.Series(list(got.values()), dtype=object).value_counts().to_dict()
        assert counts == {k: v for k, v in housing_audit.exact_sizes(n).items() if v}
    assert housing_audit.exact_sizes(200) == {"test": 40, "validate": 48, "train": 112}
    test = [i for i, s in got.items() if s == "test"]
    assert abs(np.mean(test) - 2500) < 200


@pytest.mark.parametrize("folder", FOLDERS)
def test_drift_equals_brute_force(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    pdf = housing_snapshot(spark, d).toPandas()
    new = pdf.transactiondate.map(str) >= "2017-10-01"
    got = housing_audit.housing_feature_drift(spark, d).collect()
    assert len(got) == len(pdf.columns) - 3
    for r in got:
        old, late = pdf.loc[~new, r.column_name], pdf.loc[new, r.column_name]
        a, b = old.dropna(), late.dropna()
        assert (r.n_old, r.n_new) == (len(a), len(b))
        assert r.missing_new == pytest.approx(late.isna().mean()) and r.missing_old == pytest.approx(old.isna().mean())
        if not len(a) or not len(b):
            assert r.distance is None
        elif r.column_name in ("fips", "year_built") or r.column_name.endswith("typeid") and "quality" not in r.column_name or a.dtype == object:
            assert r.distance == pytest.approx(a.value_counts(normalize=True).sub(b.value_counts(normalize=True), fill_value=0).abs().sum() / 2)
        else:
            x = np.unique(np.concatenate([a, b]))
            shares = [np.searchsorted(np.sort(s), x, "right") / len(s) for s in (a, b)]
            assert r.distance == pytest.approx(np.abs(shares[0] - shares[1]).max()), r.column_name


def test_distance_of_a_sample_without_rows_is_null(spark):
    df = spark.createDataFrame([(1.0, "a"), (None, None)], "x double, t string")
    for r in sample_distances(df, F.lit(False)).collect():
        assert (r.n_a, r.n_b, r.missing_a, r.missing_b, r.distance) == (1, 0, 0.5, None, None)


def correlations(x):
    out = {}
    for i in range(x.shape[1]):
        for j in range(i + 1, x.shape[1]):
            a, b = x[~np.isnan(x[:, [i, j]]).any(axis=1)][:, [i, j]].T
            flat = len(a) < 2 or np.ptp(a) == 0 or np.ptp(b) == 0
            out[f"c{i}", f"c{j}"] = (len(a), None if flat else np.corrcoef(a, b)[0, 1])
    return out


def test_wide_correlations_equal_pairwise_values(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 40)) * 10.0 ** rng.integers(-6, 9, 40) + 10.0 ** rng.integers(0, 6, 40)
    x[:, 1] = 2 * x[:, 0] + 1
    x[rng.random(x.shape) < 0.3] = np.nan
    x[:, 2] = 7.1  # constant
    x[:, 3] = np.where(np.isnan(x[:, 4]), rng.normal(size=300), 1e7 / 3)  # constant only where c4 is present
    x[:, 5] = np.nan
    x[:, 6] = np.where(np.arange(300) == 9, 1.0, np.nan)
    rows = [[None if np.isnan(v) else float(v) for v in r] for r in x]
    df = spark.createDataFrame(rows, ", ".join(f"c{i} double" for i in range(40)))
    got = corr_pairs(df, df.columns, block=17).collect()
    want = correlations(x)
    assert len(got) == len(want) == 780
    for r in got:
        n, value = want[r.col_a, r.col_b]
        assert r.n == n and (r.r is None) == (value is None), r
        assert value is None or r.r == pytest.approx(value, abs=1e-9), r


def test_five_hundred_columns(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(60, 500))
    x[rng.random(x.shape) < 0.1] = np.nan
    df = spark.createDataFrame([[None if np.isnan(v) else float(v) for v in r] for r in x], ", ".join(f"c{i} double" for i in range(500)))
    got, want = corr_pairs(df, df.columns).toPandas(), pd.DataFrame(x).corr().to_numpy()
    assert len(got) == 500 * 499 // 2
    at = [got[c].str[1:].astype(int) for c in ("col_a", "col_b")]
    assert np.allclose(got.r, want[at[0], at[1]], atol=1e-9)


def test_repeated_columns(spark):
    kinds = ["x", "y", None]
    rows = [(i, kinds[i % 3], [1, 2, None][i % 3], [10.0, 20.0, 30.0][i % 3], "same", f"u{i}", i % 2, "p" if i % 3 else "q", 1 - i % 2 if i else 7)
            for i in range(30)]
    df = spark.createDataFrame(rows, "id int, a string, b int, c double, one string, each string, d int, e string, f int")
    got = {tuple(r) for r in repeated_columns(df, exclude=["id"]).collect()}
    assert got == {("a", "b", 3), ("a", "c", 3), ("b", "c", 3)}
    assert repeated_columns(df.where("id < 0")).collect() == []


def test_pair_tests_equal_the_test_of_two_groups(spark, sf):
    df = housing_snapshot(spark, sf).select("logerror", "fips", F.when(F.col("bedrooms") > 3, "big").otherwise("small").alias("size"))
    counties = [r.fips for r in df.where("fips is not null").select("fips").distinct().orderBy("fips").collect()]
    many = {(r["size"], r.a, r.b): r for r in group_pair_tests(df, "logerror", F.col("fips"), counties, by=["size"]).collect()}
    assert len(many) == len(counties) * (len(counties) - 1)
    for (size, a, b), r in many.items():
        one = two_group_test(df.where(F.col("size") == size), "logerror", F.col("fips"), a, b).first()
        for c in ("n_a", "n_b", "mean_a", "levene_p", "equal_var", "t", "df", "p"):
            assert one[c] == pytest.approx(r[c]), c


def test_pairs_without_enough_rows_have_null_statistics(spark):
    df = spark.createDataFrame([("s", 0, 1.0), ("s", 1, 2.0), ("t", 2, None)], "part string, g int, x double")
    got = {(r.part, r.a, r.b): r for r in group_pair_tests(df, "x", F.col("g"), [0, 1, 2], by=["part"]).collect()}
    assert len(got) == 6
    assert (got["s", 0, 1].n_a, got["s", 0, 1].mean_b, got["s", 0, 1].t, got["s", 0, 1].p) == (1, 2.0, None, None)
    assert (got["t", 1, 2].n_b, got["t", 1, 2].mean_b) == (0, None)
