"""Relational building blocks: latest rows per key, lookup joins, filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.functions.columns import qcol

# Largest lookup (dimension) table that is broadcast to every task.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it has at most
    ``max_rows`` rows.  A larger table is left to a shuffle join that holds its rows in memory, part
    by part, so that the other side need not be sorted."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df.hint("shuffle_hash")


def bounded_tables(tables: Sequence[DataFrame], max_rows: int = MAX_BROADCAST_ROWS) -> list[DataFrame]:
    """``broadcast_if_bounded`` for several tables with one counting job."""
    if not tables:
        return []
    counts = None
    for i, t in enumerate(tables):
        c = t.agg(F.count(F.lit(1)).alias("n")).select(F.lit(i).alias("i"), "n")
        counts = c if counts is None else counts.unionByName(c)
    sizes = {r["i"]: r["n"] for r in counts.collect()}
    return [F.broadcast(t) if sizes.get(i, 0) <= max_rows else t for i, t in enumerate(tables)]


def group_max(df: DataFrame, key: str | Sequence[str], col: str, alias: str | None = None) -> DataFrame:
    """Latest (largest) non-null value of ``col`` per key (map-side combined)."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*[qcol(k) for k in keys]).agg(F.max(qcol(col)).alias(alias or col))


def latest_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Every row whose ``order_col`` equals its key's largest value; ties all kept.

    Rows with a NULL ``order_col`` never qualify.  Written as an aggregate plus a
    semi-join rather than a window: the aggregate combines map-side, so a key
    holding a large share of all rows never lands whole in one task, and the
    semi-join on ``(key, order_col)`` spreads a hot key's rows by value.
    """
    latest = group_max(df.where(qcol(order_col).isNotNull()), key, order_col)
    return df.join(latest, [key, order_col], "left_semi")


def join_lookups(df: DataFrame, lookups: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Left-join each ``(lookup, id_column)``: unmatched or NULL ids keep the row.

    Lookups are broadcast after their size is checked, so the wide side is
    never shuffled for them.
    """
    for t, (_, id_col) in zip(bounded_tables([t for t, _ in lookups]), lookups):
        df = df.join(t, [id_col], "left")
    return df


def head(df: DataFrame, key: str | Sequence[str], n: int = 5) -> DataFrame:
    """First ``n`` rows by key (a top-k, not a full sort)."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.orderBy(*[qcol(k).asc() for k in keys]).limit(n)


def lookup_row(df: DataFrame, key: str, value) -> DataFrame:
    """Rows whose key equals ``value`` (pushed down to the scan)."""
    return df.where(qcol(key) == F.lit(value))


def attach_by_key(left: DataFrame, right: DataFrame, key: str | Sequence[str], how: str = "inner") -> DataFrame:
    """Align columns of two tables by row key."""
    keys = [key] if isinstance(key, str) else list(key)
    return left.join(right, keys, how)
