"""Exact and approximate quantiles that scale to billions of values.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer.  ``quantiles(method="exact")`` avoids that:

1. One aggregate computes, per group and column, the count and a
   ``percentile_approx`` sketch (bounded memory, partial aggregation) at
   probabilities just below and above each target.  The sketch's rank error
   is at most ``n / accuracy``, so the two values bracket the exact ranks.
2. A second pass joins the small bracket table back (broadcast, its size is
   checked) and aggregates by value only inside the bracket; every value
   below it collapses into one counted row during map-side aggregation.
3. A running sum over the few remaining rows per target locates the order
   statistics at ranks ``floor(p(n-1))`` and the next one, which are
   interpolated linearly (the definition pandas, NumPy and DuckDB's
   ``quantile_cont`` use).

Rows per target after step 2 are about ``6 n / accuracy``.  When that is
still large (a group holding a big share of all rows), each wide bracket is
first narrowed by a further sketch of only the values inside it (one pass,
partial aggregation; a few hundred times narrower per pass), so the running
sum never sees more than about ``REFINE_ROWS`` rows per target.  ``method="approx"`` returns the
sketch's own values (rank error ``n / accuracy``), each a value of the column.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabprep.functions.columns import join_null_safe, qcol, unpivot_values
from tabprep.session import work_dir

DEFAULT_ACCURACY = 10000
MAX_BRACKET_ROWS = 200_000
# Groups with at most this many values are finished with the exact
# ``percentile`` aggregate instead of the bracket pass.
DIRECT_LIMIT = 1_000_000
# A bracket expected to hold more rank positions than this is narrowed again
# before the running sum, which handles one bracket in one task.
REFINE_ROWS = 2_000_000
# Probabilities of the narrowing sketch: a grid of this many steps.
REFINE_GRID = 1000
MAX_REFINE_PASSES = 4


def _long(df: DataFrame, columns: Sequence[str], by: Sequence[str]) -> DataFrame:
    return unpivot_values(df, list(columns), by).where(F.col("value").isNotNull())


def quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probs: Sequence[float],
    by: Iterable[str] = (),
    method: str = "exact",
    accuracy: int = DEFAULT_ACCURACY,
    extra: Sequence = (),
    wide_names: Sequence[str] | None = None,
) -> DataFrame:
    """Quantiles of numeric ``columns`` (NULL and NaN skipped), per ``by`` group.

    Returns a long table ``(by..., column_name, prob, n, value, extra...)``.
    Groups with no values for a column are absent.  ``extra`` are further
    aggregate expressions over the column ``value`` (for example
    ``F.avg("value").alias("mean")``), computed in the same pass as the sketch.
    """
    by = list(by)
    probs = [float(p) for p in probs]
    long = _long(df, columns, by)
    keys = [*by, "column_name"]
    if method == "approx":
        sk = long.groupBy(*[qcol(k) for k in keys]).agg(
            F.count("*").alias("n"), F.percentile_approx("value", probs, accuracy).alias("qs"), *extra
        )
        extra_names = [c for c in sk.columns if c not in (*keys, "n", "qs")]
        return sk.select(
            *[qcol(k) for k in keys], "n", *extra_names,
            F.posexplode("qs").alias("i", "value"),
        ).select(*[qcol(k) for k in keys], F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1).alias("prob"), "n", "value", *extra_names)
    if method != "exact":
        raise ValueError(f"unknown quantile method {method!r}")

    slack = 3.0 / accuracy
    lows = [max(p - slack, 0.0) for p in probs]
    highs = [min(p + slack, 1.0) for p in probs]
    sketch = long.groupBy(*[qcol(k) for k in keys]).agg(
        F.count("*").alias("n"),
        F.percentile_approx("value", lows + highs, accuracy).alias("b"),
        *extra,
    )
    extra_names = [c for c in sketch.columns if c not in (*keys, "n", "b")]
    np_ = len(probs)
    # Below 4 * accuracy values the bracket is the whole group: the rank
    # slack of the sketch is then under a few positions, and the group is
    # small enough to rank directly.
    small = F.col("n") < F.lit(4 * accuracy)
    ninf, pinf = F.lit(float("-inf")), F.lit(float("inf"))
    targets = F.array(*[
        F.struct(
            F.lit(p).alias("prob"),
            (ninf if lows[i] <= 0 else F.when(small, ninf).otherwise(F.col("b")[i])).alias("lo"),
            (pinf if highs[i] >= 1 else F.when(small, pinf).otherwise(F.col("b")[np_ + i])).alias("hi"),
        )
        for i, p in enumerate(probs)
    ])
    brackets = sketch.select(*[qcol(k) for k in keys], "n", *extra_names, F.inline(targets))
    pos = F.col("prob") * (F.col("n") - 1)
    brackets = brackets.withColumns({
        "k0": F.floor(pos).cast("long"),
        "frac": pos - F.floor(pos),
    })
    rows = brackets.limit(MAX_BRACKET_ROWS + 1).collect()
    if len(rows) <= MAX_BRACKET_ROWS and all(r["n"] <= DIRECT_LIMIT for r in rows):
        # Every group is small: Spark's exact ``percentile`` holds at most
        # DIRECT_LIMIT values per group, so it is the cheaper second pass.
        return _direct(df, long, keys, probs, rows, extra_names, brackets.schema, wide_names)
    few = len(rows) <= MAX_BRACKET_ROWS
    if few:
        wide = [r for r in rows if _width(r["n"], accuracy) > REFINE_ROWS]
        if wide:
            narrowed = _narrow(long, keys, wide, accuracy)
            rows = [r.asDict() | narrowed.get(_target(r, keys), {}) for r in rows]
        brackets = F.broadcast(df.sparkSession.createDataFrame(
            [tuple(r[c] for c in brackets.columns) for r in rows], brackets.schema))
    else:
        work_dir(df.sparkSession)
        brackets = brackets.checkpoint()
        # groups this large are few: each holds over REFINE_ROWS * accuracy / 8 values
        big = F.col("n") > F.lit(REFINE_ROWS * accuracy / 8.0)
        wide = brackets.where(big).limit(MAX_BRACKET_ROWS + 1).collect()
        if 0 < len(wide) <= MAX_BRACKET_ROWS:
            narrowed = _narrow(long, keys, wide, accuracy)
            upd = df.sparkSession.createDataFrame(
                [(*t, v["lo"], v["hi"]) for t, v in narrowed.items()],
                T.StructType([brackets.schema[k] for k in keys]
                             + [T.StructField(c, T.DoubleType()) for c in ("prob", "lo2", "hi2")]))
            brackets = join_null_safe(brackets, F.broadcast(upd), [*keys, "prob"], "left").withColumns({
                "lo": F.coalesce("lo2", "lo"), "hi": F.coalesce("hi2", "hi")}).drop("lo2", "hi2")
    extras = brackets.select(*[qcol(k) for k in keys], *extra_names).dropDuplicates(keys)

    joined = join_null_safe(long, brackets.drop(*extra_names), keys).where(F.col("value") <= F.col("hi"))
    inside = F.when(F.col("value") >= F.col("lo"), F.col("value"))
    counted = joined.groupBy(*[qcol(k) for k in keys], "prob", "n", "k0", "frac", inside.alias("v")).agg(
        F.count("*").alias("cnt")
    )
    w = Window.partitionBy(*[qcol(k) for k in keys], "prob").orderBy(F.asc_nulls_first("v")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cum = counted.withColumn("cum", F.sum("cnt").over(w))
    before = F.col("cum") - F.col("cnt")
    k1 = F.least(F.col("k0") + 1, F.col("n") - 1)
    hit0 = (before <= F.col("k0")) & (F.col("k0") < F.col("cum"))
    hit1 = (before <= k1) & (k1 < F.col("cum"))
    picked = cum.where(F.col("v").isNotNull()).groupBy(*[qcol(k) for k in keys], "prob", "n", "frac").agg(
        F.max(F.when(hit0, F.col("v"))).alias("v0"),
        F.max(F.when(hit1, F.col("v"))).alias("v1"),
    )
    val = F.when(F.col("frac") == 0, F.col("v0")).otherwise(F.col("v0") + F.col("frac") * (F.col("v1") - F.col("v0")))
    out = picked.select(*[qcol(k) for k in keys], "prob", "n", val.alias("value"))
    if extra_names:
        # one row per group: broadcast only when the brackets were few enough
        out = join_null_safe(out, F.broadcast(extras) if few else extras, keys)
    return out


def _width(n: int, accuracy: int) -> float:
    """Rank positions a first-pass bracket is expected to span."""
    return n * 8.0 / accuracy


def _target(r, keys: list[str]) -> tuple:
    return (*[r[k] for k in keys], float(r["prob"]))


def _narrow(long: DataFrame, keys: list[str], wide, accuracy: int) -> dict[tuple, dict]:
    """Narrower ``lo``/``hi`` for the given (few) wide brackets.

    Each pass joins the values with the brackets and, per target, counts the
    values below the bracket and sketches the values inside it on a grid of
    probabilities.  With ``m`` values inside, the sketch's rank error is at
    most ``m / accuracy``; the new bounds are the grid values that stay at
    least ``3 m / accuracy + 1`` ranks clear of the target ranks, so the two
    order statistics remain inside.  Returns ``{(keys..., prob): {lo, hi}}``.
    """
    spark = long.sparkSession
    grid = [i / REFINE_GRID for i in range(REFINE_GRID + 1)]
    cur = {_target(r, keys): {"lo": r["lo"], "hi": r["hi"], "k0": r["k0"], "n": r["n"],
                              "width": _width(r["n"], accuracy)} for r in wide}
    key_fields = [long.schema[k] for k in keys]
    schema = T.StructType([*key_fields, *[T.StructField(c, T.DoubleType()) for c in ("prob", "lo", "hi")],
                           T.StructField("k0", T.LongType())])
    for _ in range(MAX_REFINE_PASSES):
        todo = {t: v for t, v in cur.items() if v["width"] > REFINE_ROWS}
        if not todo:
            break
        table = spark.createDataFrame([(*t, v["lo"], v["hi"], v["k0"]) for t, v in todo.items()], schema)
        joined = join_null_safe(long, F.broadcast(table), keys).where(F.col("value") <= F.col("hi"))
        inside = F.when(F.col("value") >= F.col("lo"), F.col("value"))
        sk = joined.groupBy(*[qcol(k) for k in keys], "prob").agg(
            F.count_if(F.col("value") < F.col("lo")).alias("__below"),
            F.count(inside).alias("__inside"),
            F.percentile_approx(inside, grid, accuracy).alias("__grid"),
        ).collect()
        for r in sk:
            t = _target(r, keys)
            v = cur[t]
            m, g = r["__inside"], r["__grid"]
            if not m or not g:
                v["width"] = 0
                continue
            t0 = v["k0"] - r["__below"]
            t1 = min(v["k0"] + 1, v["n"] - 1) - r["__below"]
            slack = 3.0 * m / accuracy + 1
            i_lo = math.floor((t0 - slack) * REFINE_GRID / m)
            i_hi = math.ceil((t1 + slack) * REFINE_GRID / m)
            if i_lo >= 0:
                v["lo"] = float(g[i_lo])
            if i_hi <= REFINE_GRID:
                v["hi"] = float(g[i_hi])
            span = (min(i_hi, REFINE_GRID) - max(i_lo, 0)) / REFINE_GRID
            v["width"] = span * m + 2.0 * m / accuracy
    return {t: {"lo": v["lo"], "hi": v["hi"]} for t, v in cur.items()}


def _direct(df: DataFrame, long: DataFrame, keys: list[str], probs: list[float], rows, extra_names,
            schema: T.StructType, wide_names: Sequence[str] | None = None) -> DataFrame:
    """Second pass for small groups: the exact ``percentile`` aggregate.

    With ``wide_names`` the result has one field per probability (no re-pivot).
    """
    spark = df.sparkSession
    exact = long.groupBy(*[qcol(k) for k in keys]).agg(F.percentile("value", probs).alias("qs"))
    cols = [*keys, "n", *extra_names]
    info_schema = T.StructType([schema[c] for c in cols])
    info = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows if r["prob"] == probs[0]], info_schema)
    out = join_null_safe(exact, F.broadcast(info), keys)
    if wide_names is not None:
        return out.select(*[qcol(k) for k in keys], "n", *extra_names,
                          *[F.col("qs")[i].alias(nm) for i, nm in enumerate(wide_names)])
    out = out.select(*[qcol(k) for k in keys], "n", *extra_names, F.posexplode("qs").alias("i", "value"))
    return out.select(*[qcol(k) for k in keys],
                      F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1).alias("prob"),
                      "n", "value", *extra_names)


def quantile_table(
    df: DataFrame,
    columns: Sequence[str],
    probs: Sequence[float],
    names: Sequence[str],
    by: Iterable[str] = (),
    method: str = "exact",
    accuracy: int = DEFAULT_ACCURACY,
    extra: Sequence = (),
) -> DataFrame:
    """Wide form: one row per group and column, one field per probability,
    plus ``n`` and the ``extra`` aggregates.  Absent when a group has no values.
    """
    by = list(by)
    q = quantiles(df, columns, probs, by, method, accuracy, extra, wide_names=list(names))
    if all(nm in q.columns for nm in names):
        return q
    extra_names = [c for c in q.columns if c not in (*by, "column_name", "prob", "n", "value")]
    wide = q.groupBy(*[qcol(b) for b in by], "column_name", "n", *extra_names).agg(
        *[F.max(F.when(F.col("prob") == float(p), F.col("value"))).alias(nm) for p, nm in zip(probs, names)]
    )
    return wide


def collect_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probs: Sequence[float],
    method: str = "exact",
    accuracy: int = DEFAULT_ACCURACY,
) -> dict[str, list[float | None]]:
    """Ungrouped quantiles brought to the driver: ``{column: [q per prob]}``.

    The result has ``len(columns) * len(probs)`` numbers, whatever the data size.
    """
    rows = quantiles(df, columns, probs, (), method, accuracy).collect()
    out: dict[str, list[float | None]] = {c: [None] * len(probs) for c in columns}
    index = {float(p): i for i, p in enumerate(probs)}
    for r in rows:
        out[r["column_name"]][index[float(r["prob"])]] = r["value"]
    return out
