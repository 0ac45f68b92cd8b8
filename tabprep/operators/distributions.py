"""Distribution tables: the numbers behind histograms, box plots, violin
plots, scatter plots and pair plots, computed as Spark aggregates so a table
of any size reduces to a few rows per chart.

Bin edges are explicit (see ``tabprep.functions.binning``); their ranges come
from one min/max pass, then a single projection bins every column and one
aggregate counts all cells together.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprep.functions.binning import bin_left_closed, binned_long, equal_width_edges
from tabprep.functions.columns import join_null_safe, qcol, unpivot_values, value
from tabprep.functions.quantiles import quantile_table
from tabprep.operators.profile import min_max
from tabprep.operators.relational import broadcast_if_bounded

MAX_GROUPS = 10_000


def _edges(df: DataFrame, columns: Sequence[str], bins: int) -> dict[str, list[float] | None]:
    ranges = min_max(df, columns)
    return {c: (equal_width_edges(lo, hi, bins) if lo is not None else None) for c, (lo, hi) in ranges.items()}


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """Equal-width left-closed bins (last bin closed) per column, empty bins
    included: ``column_name, bin, lower, upper, n``."""
    edges = _edges(df, columns, bins)
    spark = df.sparkSession
    rows = [(c, i + 1, e[i], e[i + 1]) for c, e in edges.items() if e is not None for i in range(bins)]
    all_bins = spark.createDataFrame(rows, "column_name string, bin int, lower double, upper double")
    used = [c for c, e in edges.items() if e is not None]
    if not used:
        return all_bins.withColumn("n", F.lit(0).cast("long"))
    counts = binned_long(df, used, edges, "left").groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("n"))
    return all_bins.join(counts, ["column_name", "bin"], "left").select(
        "column_name", "bin", "lower", "upper", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def box_stats(df: DataFrame, columns: Sequence[str], by: Iterable[str] = (), k: float = 1.5, method: str = "exact") -> DataFrame:
    """Box-plot numbers per column (and group): n, q1, median, q3, the whiskers
    (extreme values within the inclusive fences) and outlier counts."""
    by = list(by)
    q = quantile_table(df, columns, [0.25, 0.5, 0.75], ["q1", "median", "q3"], by=by, method=method)
    fences = q.withColumns({
        "lo": F.col("q1") - k * (F.col("q3") - F.col("q1")),
        "hi": F.col("q3") + k * (F.col("q3") - F.col("q1")),
    })
    rows = fences.limit(MAX_GROUPS + 1).collect()
    if len(rows) <= MAX_GROUPS:
        fences = F.broadcast(df.sparkSession.createDataFrame(rows, fences.schema))
    long = unpivot_values(df, list(columns), by).where(F.col("value").isNotNull())
    keys = [*by, "column_name"]
    j = join_null_safe(long, fences.select(*[qcol(k_) for k_ in keys], "lo", "hi"), keys)
    v = F.col("value")
    tails = j.groupBy(*[qcol(k_) for k_ in keys]).agg(
        F.min(F.when(v >= F.col("lo"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("hi"), v)).alias("upper_whisker"),
        F.count_if(v < F.col("lo")).alias("n_low_outliers"),
        F.count_if(v > F.col("hi")).alias("n_high_outliers"),
    )
    out = join_null_safe(fences.drop("lo", "hi"), tails, keys)
    return out.select(*[qcol(b) for b in by], "column_name", F.col("n").cast("long").alias("n"), "q1", "median", "q3",
                      "lower_whisker", "upper_whisker", "n_low_outliers", "n_high_outliers")


def density_by_group(df: DataFrame, column: str, group: str | Column, group_name: str = "group",
                     grid: int = 50) -> DataFrame:
    """Gaussian kernel density per group on ``grid`` equally spaced points
    between the group's min and max; Scott bandwidth ``s * n^(-1/5)``.

    Groups need at least two values and a positive sample std.  Rows are first
    reduced to distinct ``(group, value)`` counts, so the kernel is evaluated
    once per distinct value and grid point, not once per row.
    """
    g = qcol(group) if isinstance(group, str) else group
    base = df.select(g.alias(group_name), value(df, column).alias("v")).where(
        F.col(group_name).isNotNull() & F.col("v").isNotNull())
    stats = base.groupBy(group_name).agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"),
                                         F.min("v").alias("lo"), F.max("v").alias("hi"))
    stats = stats.where((F.col("n") >= 2) & (F.col("s") > 0))
    step = (F.col("hi") - F.col("lo")) / (grid - 1)
    points = stats.select(group_name, "n", (F.col("s") * F.pow("n", F.lit(-1.0 / 5.0))).alias("h"), "lo", step.alias("step"),
                          F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("j"))
    points = points.select(group_name, "n", "h", "j", (F.col("lo") + F.col("j") * F.col("step")).alias("x"))
    points = broadcast_if_bounded(points)
    distinct = base.groupBy(group_name, "v").agg(F.count(F.lit(1)).alias("w"))
    z = (F.col("x") - F.col("v")) / F.col("h")
    kern = F.col("w") * F.exp(-0.5 * z * z) / math.sqrt(2.0 * math.pi)
    dens = distinct.join(points, group_name).groupBy(group_name, "j", "x", "n", "h").agg(F.sum(kern).alias("k"))
    return dens.select(group_name, "j", "x", (F.col("k") / (F.col("n") * F.col("h"))).alias("density"))


def scatter_bins(df: DataFrame, x: str, y: str, bins: int = 10, hue: str | None = None,
                 x_name: str = "x_bin", y_name: str = "y_bin", hue_name: str | None = None,
                 facet: Column | None = None, facet_name: str = "facet") -> DataFrame:
    """Joint distribution of two columns over rows where both are present:
    non-empty cells of a ``bins`` x ``bins`` grid with counts, and the mean of
    ``hue`` per cell.  With ``facet`` the cells are split by that expression
    (rows with a NULL facet are left out) while edges stay shared."""
    used = df.where(value(df, x).isNotNull() & value(df, y).isNotNull())
    edges = _edges(used, [x, y], bins)
    # Without a usable row there are no edges, and no cells either.
    place = lambda c: bin_left_closed(value(used, c), edges[c]) if edges[c] is not None else F.lit(None).cast("int")
    sel = [place(x).alias(x_name), place(y).alias(y_name)]
    keys = [x_name, y_name]
    if facet is not None:
        sel.insert(0, facet.alias(facet_name))
        keys.insert(0, facet_name)
    aggs = [F.count(F.lit(1)).alias("n")]
    if hue is not None:
        sel.append(value(used, hue).alias("__hue"))
        aggs.append(F.avg("__hue").alias(hue_name or f"mean_{hue}"))
    cells = used.select(*sel)
    if facet is not None:
        cells = cells.where(F.col(facet_name).isNotNull())
    return cells.groupBy(*keys).agg(*aggs)


def pair_bins(df: DataFrame, columns: Sequence[Column | str], names: Sequence[str], bins: int = 10) -> DataFrame:
    """Pair-plot numbers: for every pair ``(col_x, col_y)`` with ``col_x``
    earlier, non-empty 2-D cells over rows where both are present; on the
    diagonal (``col_x = col_y``, ``y_bin`` NULL) 1-D counts with empty bins.
    Edges per column come from all its present values."""
    exprs = [qcol(c) if isinstance(c, str) else c for c in columns]
    base = df.select(*[e.cast("double").alias(n) for e, n in zip(exprs, names)])
    edges = _edges(base, list(names), bins)
    b = {n: (bin_left_closed(F.col(n), edges[n]) if edges[n] is not None else F.lit(None).cast("int")) for n in names}
    binned = base.select(*[b[n].alias(n) for n in names])
    structs = []
    for n in names:
        structs.append(F.struct(F.lit(n).alias("col_x"), F.lit(n).alias("col_y"), F.col(n).alias("x_bin"),
                                F.lit(None).cast("int").alias("y_bin")))
    for i, a in enumerate(names):
        for c in names[i + 1:]:
            structs.append(F.when(F.col(a).isNotNull() & F.col(c).isNotNull(), F.struct(
                F.lit(a).alias("col_x"), F.lit(c).alias("col_y"), F.col(a).alias("x_bin"), F.col(c).alias("y_bin"))))
    cells = binned.select(F.explode(F.array(*structs)).alias("s")).where(
        F.col("s").isNotNull() & F.col("s.x_bin").isNotNull()).select("s.*")
    counts = cells.groupBy("col_x", "col_y", "x_bin", "y_bin").agg(F.count(F.lit(1)).alias("n"))
    spark = df.sparkSession
    diag = spark.createDataFrame([(n, n, i + 1) for n in names if edges[n] is not None for i in range(bins)],
                                 "col_x string, col_y string, x_bin int")
    diag_counts = diag.join(counts.where(F.col("y_bin").isNull()).drop("y_bin"), ["col_x", "col_y", "x_bin"], "left") \
        .select("col_x", "col_y", "x_bin", F.lit(None).cast("int").alias("y_bin"), F.coalesce("n", F.lit(0)).cast("long").alias("n"))
    return counts.where(F.col("y_bin").isNotNull()).unionByName(diag_counts)
