"""Binning by explicit edges.

Three conventions are needed and each compares values with explicit edges, so
a value on an edge lands in the same bin in every engine:

* ``left``  - ``[e(i-1), e(i))``, the last bin also closed on the right
  (histograms and scatter grids);
* ``right`` - ``(e(i-1), e(i)]``, values at or below the first edge excluded
  (labelled cuts);
* ``right_min`` - ``(e(i-1), e(i)]`` with the first edge lowered so that the
  minimum falls in bin 1 (binned value counts).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


def equal_width_edges(lo: float, hi: float, bins: int) -> list[float]:
    """``e_i = lo + i*(hi-lo)/bins``; a constant column spans ``lo +/- 0.5``."""
    if lo == hi:
        lo, hi = lo - 0.5, lo + 0.5
    edges = [lo + i * (hi - lo) / bins for i in range(bins + 1)]
    edges[-1] = hi  # exactly the maximum, so it always lands in the last bin
    return edges


def value_count_edges(lo: float, hi: float, bins: int) -> list[float]:
    """Edges for right-closed binned counts; the first edge is lowered by 0.1% of
    the range so the minimum is counted.  A constant column spans ``lo +/- 0.1%``
    of ``|lo|`` (or ``+/- 0.001`` at zero)."""
    if hi == lo:
        d = 0.001 * abs(lo) if lo != 0 else 0.001
        a, b = lo - d, lo + d
        edges = [a + i * (b - a) / bins for i in range(bins + 1)]
        edges[-1] = b
        return edges
    edges = [lo + i * (hi - lo) / bins for i in range(bins + 1)]
    edges[0] = lo - 0.001 * (hi - lo)
    edges[-1] = hi  # exactly the maximum, so every value is counted
    return edges


def exact_value_count_edges(lo: float, hi: float, bins: int) -> list[float]:
    """``value_count_edges`` for comparing: each edge is the largest double that isn't above the true one,
    so a value on a true edge never slips over it."""
    first, last = Fraction(lo), Fraction(hi)
    if lo == hi:
        margin = abs(first) / 1000 or Fraction(1, 1000)
        first, last = first - margin, last + margin
    edges = [first + i * (last - first) / bins for i in range(bins + 1)]
    edges[0] -= (last - first) / 1000
    down = lambda e: float(e) if Fraction(float(e)) <= e else math.nextafter(float(e), -math.inf)
    return [down(e) for e in edges]


def bin_left_closed(x: Column, edges: Sequence[float]) -> Column:
    """Bin number 1..n for ``[e(i-1), e(i))`` bins, last bin closed; NULL outside."""
    n = len(edges) - 1
    inner = sum((x >= F.lit(float(e))).cast("int") for e in edges[1:-1]) if n > 1 else F.lit(0)
    inside = (x >= F.lit(float(edges[0]))) & (x <= F.lit(float(edges[-1])))
    return F.when(inside, inner + 1).cast("int")


def bin_right_closed(x: Column, edges: Sequence[float]) -> Column:
    """Bin number 1..n for ``(e(i-1), e(i)]`` bins; NULL outside ``(e0, en]``."""
    n = len(edges) - 1
    inner = sum((x > F.lit(float(e))).cast("int") for e in edges[1:-1]) if n > 1 else F.lit(0)
    inside = (x > F.lit(float(edges[0]))) & (x <= F.lit(float(edges[-1])))
    return F.when(inside, inner + 1).cast("int")


def interval_label(lo: float, hi: float) -> str:
    """Label of a right-closed interval, e.g. ``(0, 50]``."""
    def fmt(v: float) -> str:
        return str(int(v)) if float(v).is_integer() else repr(float(v))
    return f"({fmt(lo)}, {fmt(hi)}]"


def cut(x: Column, edges: Sequence[float], labels: Sequence[str] | None = None) -> Column:
    """Right-closed labelled bins; values outside ``(e0, en]`` and NULL give NULL."""
    if labels is None:
        labels = [interval_label(a, b) for a, b in zip(edges[:-1], edges[1:])]
    if len(labels) != len(edges) - 1:
        raise ValueError("need one label per bin")
    expr = None
    for a, b, lab in zip(edges[:-1], edges[1:], labels):
        cond = (x > F.lit(a)) & (x <= F.lit(b))
        expr = F.when(cond, F.lit(lab)) if expr is None else expr.when(cond, F.lit(lab))
    return expr


def binned_long(df, columns: Sequence[str], edges: dict, closed: str = "left"):
    """``(column_name, bin)`` for every present value of ``columns``.

    Columns are unpivoted (one narrow pass) and joined with a small
    broadcast table of each column's edges, so the generated code stays the
    same size however many columns are binned.  The bin is first estimated
    arithmetically from the (equally spaced) inner edges, then corrected by
    one comparison with the explicit edges on each side, so the result is
    exactly the edge comparison.  ``closed`` is ``left`` (``[e(i-1), e(i))``,
    last bin closed) or ``right`` (``(e(i-1), e(i)]``).
    """
    from tabprep.functions.columns import unpivot_values

    used = [c for c in columns if edges.get(c) is not None]
    spark = df.sparkSession
    rows = []
    for c in used:
        e = [float(x) for x in edges[c]]
        n = len(e) - 1
        w = (e[-2] - e[1]) / (n - 2) if n > 2 else ((e[-1] - e[0]) / n if n > 0 else 1.0)
        rows.append((c, e, e[1] if n > 1 else e[0], w if w > 0 else 1.0, n))
    table = spark.createDataFrame(rows, "column_name string, edges array<double>, base double, w double, n int")
    long = unpivot_values(df, used).where(F.col("value").isNotNull()).join(F.broadcast(table), "column_name")
    v, n = F.col("value"), F.col("n")
    lo, hi = F.element_at("edges", 1), F.element_at("edges", n + 1)

    def edge(i):  # e(i), 0-based
        return F.element_at("edges", i + 1)

    def clamp(x):
        return F.least(F.greatest(x, F.lit(1)), n)

    rel = (v - F.col("base")) / F.col("w")
    if closed == "left":
        inside = (v >= lo) & (v <= hi)
        g = clamp((F.floor(rel) + 2).cast("int"))
        fixed = (F.when(v < edge(g - 1), g - 1)
                 .when((g < n) & (v >= edge(g)), g + 1).otherwise(g))
    else:
        inside = (v > lo) & (v <= hi)
        g = clamp((F.ceil(rel) + 1).cast("int"))
        fixed = (F.when(v <= edge(g - 1), g - 1)
                 .when(v > edge(g), g + 1).otherwise(g))
    return long.where(inside).select("column_name", fixed.cast("int").alias("bin"))
