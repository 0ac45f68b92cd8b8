"""Correlation and hypothesis tests as distributed aggregates.

Each test is one aggregate pass that yields a handful of numbers (counts,
means, variances, co-moments); the statistic and its p-value are then column
expressions over those few rows.  p-values use the incomplete beta function
(``tabprep.functions.distributions``).
"""

from __future__ import annotations

import math

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabprep.functions.columns import category_columns, join_null_safe, qcol, value
from tabprep.functions.distributions import corr_p, f_upper_p, t_two_sided_p
from tabprep.functions.quantiles import quantiles
from tabprep.operators.relational import broadcast_if_bounded


def _clip_r(r: Column) -> Column:
    return F.when(r > 1.0, 1.0).when(r < -1.0, -1.0).otherwise(r)


def pearson_pairs(df: DataFrame, pairs: Sequence[tuple[str, str]], names=("col_a", "col_b")) -> DataFrame:
    """n, r and two-sided p for each ``(a, b)`` pair over rows where both are present.

    Each row is expanded into one ``(pair, x, y)`` entry per pair with both
    values present (a narrow Generate), and one aggregate keyed by pair
    computes count and the co-moments with Spark's numerically stable
    ``regr_*`` functions; the shuffle carries one partial row per pair and
    task.  r is NULL for a constant column or n < 2.
    """
    entries = []
    for i, (a, b) in enumerate(pairs):
        x, y = value(df, a), value(df, b)
        entries.append(F.when(x.isNotNull() & y.isNotNull(), F.struct(F.lit(i).alias("pair"), x.alias("x"), y.alias("y"))))
    long = df.select(F.explode(F.array(*entries)).alias("e")).where(F.col("e").isNotNull()).select("e.*")
    # Rounding can make a constant look as if it varied.
    varies = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    agg = long.groupBy("pair").agg(
        F.count(F.lit(1)).alias("n"),
        F.when(varies, F.try_divide(F.regr_sxy("y", "x"), F.sqrt(F.regr_sxx("y", "x") * F.regr_syy("y", "x")))).alias("r"),
    )
    spark = df.sparkSession
    names_df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], f"pair int, {names[0]} string, {names[1]} string")
    out = names_df.join(agg, "pair", "left").select(
        names[0], names[1], F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        F.when(F.col("n") >= 2, _clip_r(F.col("r"))).alias("r"))
    return out.withColumn("p", corr_p(F.col("r"), F.col("n")))


#: Columns whose products with as many others one task sums at a time.
BLOCK_COLUMNS = 500
#: A pair is looked at again if its rows hold less than this share of a column's mean square.
CLOSE_TO_CONSTANT = 1e-9


def _cross_products(df: DataFrame, left: Sequence[str], right: Sequence[str], center: dict, scale: dict) -> DataFrame:
    """``i, j, n, sx, sy, sxx, syy, sxy`` for each pair of a ``left`` and a ``right`` column, over rows where both are present.

    Values are moved and scaled to mean 0 and deviation 1 first.  A task multiplies whole
    batches of rows and passes on one row per pair.
    """
    names = ["n", "sx", "sy", "sxx", "syy", "sxy"]
    columns = list(dict.fromkeys([*left, *right]))
    at = [[columns.index(c) for c in side] for side in (left, right)]
    mid, width = np.array([center[c] for c in columns]), np.array([scale[c] for c in columns])

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((len(names), len(left), len(right)))
        for b in batches:
            x = (b.to_numpy(dtype=float) - mid) / width
            present = ~np.isnan(x)
            x = np.where(present, x, 0.0)
            (xa, pa), (xb, pb) = [(x[:, k], present[:, k].astype(float)) for k in at]
            for total, (u, v) in zip(sums, [(pa, pb), (xa, pb), (pa, xb), (xa**2, pb), (pa, xb**2), (xa, xb)]):
                total += u.T @ v
        i, j = np.indices(sums.shape[1:])
        yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), **{m: s.ravel() for m, s in zip(names, sums)}})

    rows = df.select(*[value(df, c).alias(f"c{k}") for k, c in enumerate(columns)])
    parts = rows.mapInPandas(multiply, "i int, j int, " + ", ".join(f"{m} double" for m in names))
    return parts.groupBy("i", "j").agg(*[F.sum(m).alias(m) for m in names])


def corr_pairs(df: DataFrame, columns: Sequence[str], block: int = BLOCK_COLUMNS) -> DataFrame:
    """``col_a, col_b, n, r, p`` for every two of ``columns``, the earlier one first, over rows where both are present.

    For wide tables: rows are multiplied in batches, never expanded into one entry per
    pair.  Columns are taken in blocks, which bound a task's memory.  r is null if n < 2 or either column is
    constant over the pair's rows.  Sums can't tell a constant from a tiny spread, so the few pairs that come close are
    computed once more by ``pearson_pairs``.
    """
    cols, spark = list(columns), df.sparkSession
    spread = df.agg(*[F.struct(F.avg(value(df, c)), F.stddev_pop(value(df, c))).alias(f"c{i}") for i, c in enumerate(cols)]).first()
    center = {c: spread[i][0] or 0.0 for i, c in enumerate(cols)}
    # A constant may seem to vary by rounding, which must not be blown up.
    scale = {c: max(spread[i][1] or 0.0, CLOSE_TO_CONSTANT * abs(center[c])) or 1.0 for i, c in enumerate(cols)}
    blocks = [cols[i : i + block] for i in range(0, len(cols), block)]
    found = None
    for i, left in enumerate(blocks):
        for j, right in enumerate(blocks[i:], i):
            names = lambda side, at: F.get(F.array(*[F.lit(c) for c in side]), F.col(at))
            sums = _cross_products(df, left, right, center, scale)
            sums = sums.where("i < j") if i == j else sums
            sums = sums.select(names(left, "i").alias("col_a"), names(right, "j").alias("col_b"), "n", "sx", "sy", "sxx", "syy", "sxy")
            found = sums if found is None else found.unionByName(sums)
    if found is None:
        return spark.createDataFrame([], "col_a string, col_b string, n long, r double, p double")
    n = F.col("n")
    vx, vy = (F.col(f"s{v}{v}") - F.try_divide(F.pow(f"s{v}", F.lit(2)), n) for v in "xy")
    close = (n >= 2) & ((vx <= CLOSE_TO_CONSTANT * F.greatest("sxx", n)) | (vy <= CLOSE_TO_CONSTANT * F.greatest("syy", n)))
    r = F.try_divide(F.col("sxy") - F.try_divide(F.col("sx") * F.col("sy"), n), F.sqrt(vx * vy))
    found = spark.createDataFrame(found.select(
        "col_a", "col_b", n.cast("long").alias("n"), close.alias("close"), F.when((n >= 2) & ~close, _clip_r(r)).alias("r")).collect(),
        "col_a string, col_b string, n long, close boolean, r double")
    again = [(x.col_a, x.col_b) for x in found.where("close").collect()]
    out = found.where("not close").select("col_a", "col_b", "n", "r")
    for i in range(0, len(again), block):
        out = out.unionByName(pearson_pairs(df, again[i : i + block]).select("col_a", "col_b", "n", "r"))
    return out.withColumn("p", corr_p(F.col("r"), F.col("n")))


def corr_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every ordered pair, diagonal included: ``col_a, col_b, n, r, p``.

    Each unordered pair is aggregated once and mirrored.
    """
    cols = list(columns)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    half = pearson_pairs(df, pairs)
    mirror = half.where(F.col("col_a") != F.col("col_b")).select(
        F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "n", "r", "p")
    return half.unionByName(mirror)


def significant_correlations(df: DataFrame, columns: Sequence[str], sig_level: float = 0.05) -> DataFrame:
    """Strict lower triangle (``col_a`` after ``col_b`` in column order) of pairs with p < level."""
    cols = list(columns)
    pairs = [(cols[i], cols[j]) for i in range(len(cols)) for j in range(i)]
    return pearson_pairs(df, pairs).where(F.col("p") < F.lit(sig_level))


def corr_with_target(df: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """Correlation of each column with the target (target included), strongest first."""
    out = pearson_pairs(df, [(c, target) for c in columns]).select(
        F.col("col_a").alias("column_name"), "n", F.col("r").alias("corr_coef"), F.col("p").alias("p_value"))
    return out.orderBy(F.desc_nulls_last(F.abs("corr_coef")), "column_name")


# Value-ordered buckets for average ranks; each bucket's running sum is one
# window partition, so this bounds the distinct values any one task ranks.
RANK_BUCKETS = 1024


def average_ranks(df: DataFrame, column: str, name: str = "rank") -> DataFrame:
    """``(value, rank)`` for every distinct non-null value: ascending rank from 1,
    tied values sharing the mean of their positions.

    Scales without a single-task window: distinct values are counted
    (map-side combined), split into value-ordered buckets at approximate
    quantiles (assigned by binary search), bucket totals are prefix-summed
    over at most RANK_BUCKETS rows on the driver, and running sums are taken
    within each bucket.
    """
    from pyspark.ml.feature import Bucketizer

    vals = df.select(value(df, column).alias("v")).where(F.col("v").isNotNull())
    counts = vals.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    probs = [i / RANK_BUCKETS for i in range(1, RANK_BUCKETS)]
    cuts = counts.agg(F.percentile_approx("v", probs, 100 * RANK_BUCKETS).alias("q")).first()["q"] or []
    cuts = sorted({c for c in cuts if math.isfinite(c)})
    if cuts:
        splits = [float("-inf"), *cuts, float("inf")]
        b = Bucketizer(splits=splits, inputCol="v", outputCol="bf").transform(counts) \
            .withColumn("b", F.col("bf").cast("int")).drop("bf")
    else:  # no values, or no finite ones: a single bucket
        b = counts.withColumn("b", F.lit(0))
    totals = b.groupBy("b").agg(F.sum("c").alias("t"))
    spark = df.sparkSession

    tot_rows = sorted((r["b"], r["t"]) for r in totals.collect())
    offsets, acc = [], 0
    for bid, t in tot_rows:
        offsets.append((bid, acc))
        acc += t
    off = F.broadcast(spark.createDataFrame(offsets, "b int, off long"))
    w = Window.partitionBy("b").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = b.join(off, "b").withColumn("cum", F.sum("c").over(w))
    start = F.col("off") + F.col("cum") - F.col("c") + 1
    return ranked.select(F.col("v").alias("value"), (start + (F.col("c") - 1) / 2.0).alias(name))


def spearman(df: DataFrame, a: str, b: str) -> DataFrame:
    """Spearman's rho (Pearson r of average ranks) and its p-value over rows
    where both are present.  One row: n, rho, p."""
    both = df.select(value(df, a).alias("a"), value(df, b).alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull())
    ra = average_ranks(both, "a", "ra").withColumnRenamed("value", "a")
    rb = average_ranks(both, "b", "rb").withColumnRenamed("value", "b")
    ranked = both.join(ra, "a").join(rb, "b")
    out = ranked.agg(
        F.count(F.lit(1)).alias("n"),
        F.try_divide(F.regr_sxy("rb", "ra"), F.sqrt(F.regr_sxx("rb", "ra") * F.regr_syy("rb", "ra"))).alias("rho"),
    )
    out = out.withColumn("rho", F.when(F.col("n") >= 2, _clip_r(F.col("rho"))))
    return out.select("n", "rho", corr_p(F.col("rho"), F.col("n")).alias("p"))


#: Value-ordered parts in which two samples' running shares are compared.
DISTANCE_PARTS = 128


def sample_distances(df: DataFrame, second: Column, exclude: Sequence[str] = ()) -> DataFrame:
    """How differently two samples are distributed, per column.

    ``second`` says which rows belong to the second sample; null counts as the first.  Returns ``column_name``, the present values
    ``n_a, n_b``, the shares of missing ones ``missing_a, missing_b`` (null for a sample without rows) and ``distance``, from 0 to 1: for
    text and columns marked as categories half the summed difference between the shares of each value, for numbers the
    largest difference between the shares of values up to any point.  It is null if a sample has no values.

    All columns are counted together by value.  Numbers are cut into parts in order of value, so no
    task runs through a whole column.
    """
    cols = [c for c in df.columns if c not in exclude]
    named = [c for c in cols if c in category_columns(df)]
    rows = df.withColumn("__second", F.coalesce(second, F.lit(False)))
    entry = lambda i, c: F.struct(
        F.lit(i).alias("i"), "__second",
        (qcol(c).cast("string") if c in named else F.lit(None).cast("string")).alias("name"),
        (F.lit(None).cast("double") if c in named else value(df, c)).alias("x"))
    long = rows.select(F.inline(F.array(*[entry(i, c) for i, c in enumerate(cols)])))
    present = F.col("name").isNotNull() | F.col("x").isNotNull()
    second = F.col("__second")
    counts = long.groupBy("i", "name", "x", present.alias("present")).agg(
        F.count_if(~second).alias("a"), F.count_if(second).alias("b"))
    totals = counts.groupBy("i").agg(
        *[F.coalesce(F.sum(F.when(F.col("present"), F.col(s))), F.lit(0)).alias(f"n_{s}") for s in "ab"],
        *[F.sum(s).alias(f"rows_{s}") for s in "ab"],
        F.percentile_approx("x", [k / DISTANCE_PARTS for k in range(1, DISTANCE_PARTS)], 100 * DISTANCE_PARTS).alias("cuts"))
    shares = counts.where("present").join(F.broadcast(totals), "i").select(
        "i", "name", "x", *[F.try_divide(s, f"n_{s}").alias(s) for s in "ab"],
        F.size(F.filter("cuts", lambda c: c < F.col("x"))).alias("part"))
    by_name = shares.where("name is not null").groupBy("i").agg((F.sum(F.abs(F.col("a") - F.col("b"))) / 2).alias("distance"))

    numbers = shares.where("x is not null").withColumn("gap", F.col("a") - F.col("b"))
    before = Window.partitionBy("i").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = numbers.groupBy("i", "part").agg(F.sum("gap").alias("gap")).select(
        "i", "part", F.coalesce(F.sum("gap").over(before), F.lit(0.0)).alias("start"))
    upto = F.sum("gap").over(Window.partitionBy("i", "part").orderBy("x").rowsBetween(Window.unboundedPreceding, 0))
    by_value = numbers.withColumn("upto", upto).join(F.broadcast(starts), ["i", "part"]).groupBy("i").agg(
        F.max(F.abs(F.col("start") + F.col("upto"))).alias("distance"))
    names = F.broadcast(df.sparkSession.createDataFrame(list(enumerate(cols)), "i int, column_name string"))
    known = (F.col("n_a") > 0) & (F.col("n_b") > 0)
    return names.join(totals, "i", "left").join(by_name.unionByName(by_value), "i", "left").select(
        "column_name", *[F.coalesce(f"n_{s}", F.lit(0)).cast("long").alias(f"n_{s}") for s in "ab"],
        *[F.try_divide(F.col(f"rows_{s}") - F.col(f"n_{s}"), f"rows_{s}").alias(f"missing_{s}") for s in "ab"],
        F.when(known, F.least(F.lit(1.0), "distance")).alias("distance"))


MOMENTS = ("n", "mean", "std", "zmean", "zvar")


def group_moments(df: DataFrame, column: str, group: Column, by: Sequence[str] = ()) -> DataFrame:
    """Per ``by`` and ``group``: ``n, mean, std`` of the present values, and mean and variance
    (``zmean, zvar``) of their distance from the group's median.

    These few numbers are all that a test of two groups needs, so many pairs can be
    tested from one table.
    """
    base = df.select(*[qcol(b) for b in by], group.alias("g"), value(df, column).alias("x"))
    base = base.where(F.col("x").isNotNull() & F.col("g").isNotNull())
    med = quantiles(base, ["x"], [0.5], by=[*by, "g"]).select(*[qcol(b) for b in by], "g", F.col("value").alias("med"))
    dev = join_null_safe(base, broadcast_if_bounded(med), [*by, "g"]).withColumn("z", F.abs(F.col("x") - F.col("med")))
    return dev.groupBy(*[qcol(b) for b in by], "g").agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("std"),
        F.avg("z").alias("zmean"), F.var_samp("z").alias("zvar"))


def _tests(a: Column, b: Column) -> dict[str, Column]:
    """Median-centred Levene test of two groups' moments, then a pooled (equal variances) or Welch t-test.

    What can't be computed, for want of rows or of spread, is null.
    """
    over = F.try_divide
    na, nb = a["n"].cast("double"), b["n"].cast("double")
    within = na + nb - 2
    zbar = over(na * a["zmean"] + nb * b["zmean"], na + nb)
    between = na * F.pow(a["zmean"] - zbar, 2) + nb * F.pow(b["zmean"] - zbar, 2)
    # A group of one row has no variance, and adds nothing to the sum of squares.
    squares = lambda n, var: F.when(n == 1, 0.0).otherwise((n - 1) * var)
    levene_f = over(between, over(squares(na, a["zvar"]) + squares(nb, b["zvar"]), within))
    levene_p = f_upper_p(levene_f, F.lit(1.0), within)
    equal_var = levene_p >= 0.05
    diff = a["mean"] - b["mean"]
    var_a, var_b = F.pow(a["std"], 2), F.pow(b["std"], 2)
    pooled = over(squares(na, var_a) + squares(nb, var_b), within)
    ua, ub = over(var_a, na), over(var_b, nb)
    t = F.when(equal_var, over(diff, F.sqrt(pooled * (over(F.lit(1.0), na) + over(F.lit(1.0), nb))))).otherwise(
        over(diff, F.sqrt(ua + ub)))
    dof = F.when(equal_var, within).otherwise(
        over(F.pow(ua + ub, 2), over(F.pow(ua, 2), na - 1) + over(F.pow(ub, 2), nb - 1)))
    return {"levene_f": levene_f, "levene_p": levene_p, "equal_var": equal_var, "t": t, "df": dof, "p": t_two_sided_p(t, dof)}


def group_pair_tests(df: DataFrame, column: str, group: Column, labels: Sequence, by: Sequence[str] = ()) -> DataFrame:
    """Test the mean of ``column`` between every two of ``labels``, within each group of ``by``.

    Returns ``by..., a, b`` and, for both, ``n, mean, std``, then ``levene_f, levene_p, equal_var, t, df,
    p``.  ``group`` gives a label or null.  All pairs appear wherever ``df`` has rows, also those of a label
    without values, whose ``n`` is 0.
    """
    keys = [qcol(b) for b in by]
    moments = group_moments(df, column, group, by)
    one = lambda label: F.max(F.when(F.col("g") == F.lit(label), F.struct(*MOMENTS)))
    wide = moments.groupBy(*keys).agg(*[one(label).alias(f"m{i}") for i, label in enumerate(labels)])
    if by:
        wide = join_null_safe(df.select(*keys).distinct(), wide, list(by), "left")
    pairs = [F.struct(F.lit(x).alias("a"), F.lit(y).alias("b"), F.col(f"m{i}").alias("ma"), F.col(f"m{j}").alias("mb"))
             for i, x in enumerate(labels) for j, y in enumerate(labels) if i < j]
    each = wide.select(*keys, F.explode(F.array(*pairs)).alias("c")).select(*keys, "c.*")
    sides = [F.coalesce(F.col(f"m{s}.n"), F.lit(0)).cast("long").alias(f"n_{s}") for s in "ab"]
    sides += [F.col(f"m{s}.{m}").alias(f"{m}_{s}") for m in ("mean", "std") for s in "ab"]
    tests = _tests(F.col("ma"), F.col("mb"))
    return each.select(*keys, "a", "b", *sides, *[c.alias(name) for name, c in tests.items()])


def two_group_test(df: DataFrame, column: str, group: Column, label_a: str, label_b: str) -> DataFrame:
    """Median-centred Levene test, then a pooled (equal variances) or Welch t-test.

    ``group`` is an expression giving ``label_a``, ``label_b`` or NULL/other
    (left out).  Output: one row with n, means, Levene F and p, the choice,
    t, its degrees of freedom and two-sided p.
    """
    chosen = F.when(group.isin(label_a, label_b), group)
    return group_pair_tests(df, column, chosen, [label_a, label_b]).drop("a", "b", "std_a", "std_b")
