"""Cleaning: sparse columns and rows, duplicates, median fill, IQR outliers.

Thresholds round half to even (2.5 -> 2), as Python's ``round`` does, and are
computed on the driver from counts gathered in one aggregate pass.  IQR
fences are gathered as literals, so each filter is pushed into the scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprep.functions.columns import numeric_columns, qcol, value
from tabprep.functions.quantiles import collect_quantiles, quantile_table
from tabprep.operators.profile import describe, is_missing
from tabprep.operators.relational import broadcast_if_bounded


def round_half_even(x: float) -> int:
    return int(round(x))


def non_null_counts(df: DataFrame) -> tuple[int, dict[str, int]]:
    """Row count and non-missing count of every column, in one pass."""
    row = df.agg(F.count(F.lit(1)).alias("__n"),
                 *[F.count_if(~is_missing(df, c)).alias(f"c{i}") for i, c in enumerate(df.columns)]).first()
    return row["__n"], {c: row[f"c{i}"] for i, c in enumerate(df.columns)}


def drop_sparse_columns(df: DataFrame, prop_required: float = 0.5) -> DataFrame:
    """Keep columns with at least ``round(prop_required * rows)`` non-missing values."""
    n, counts = non_null_counts(df)
    threshold = round_half_even(prop_required * n)
    return df.select(*[qcol(c) for c in df.columns if counts[c] >= threshold])


def drop_sparse_rows(df: DataFrame, prop_required: float = 0.75) -> DataFrame:
    """Keep rows with at least ``round(prop_required * columns)`` non-missing values
    (every column counts, keys included).  A filter; no shuffle."""
    threshold = round_half_even(prop_required * len(df.columns))
    filled = sum((~is_missing(df, c)).cast("int") for c in df.columns)
    return df.where(filled >= threshold)


def handle_missing_values(df: DataFrame, prop_required_column: float = 0.5, prop_required_row: float = 0.75) -> DataFrame:
    """Drop sparse columns, then sparse rows judged on the surviving columns."""
    return drop_sparse_rows(drop_sparse_columns(df, prop_required_column), prop_required_row)


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Rows with no missing value in any column."""
    cond = F.lit(True)
    for c in df.columns:
        cond = cond & ~is_missing(df, c)
    return df.where(cond)


def drop_duplicates(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Rows equal in all (or ``subset``) columns appear once; NULL equals NULL."""
    return df.dropDuplicates(list(subset)) if subset else df.dropDuplicates()


def drop_keyed_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Rows that are equal in all columns but ``key`` appear once, with the smallest key.

    NULL equals NULL.  Wide rows are costly to shuffle, so they are first compared by a hash;
    only rows whose hash occurs twice are grouped by their values.
    """
    others = [c for c in df.columns if c != key]
    hashed = df.withColumn("__hash", F.xxhash64(*[qcol(c) for c in others]))
    twice = broadcast_if_bounded(hashed.groupBy("__hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("__hash"))
    alone = hashed.join(twice, "__hash", "left_anti").drop("__hash")
    row = F.struct(qcol(key).alias("__key"), F.struct(*[qcol(c) for c in df.columns]).alias("row"))
    same = hashed.join(twice, "__hash", "left_semi").groupBy("__hash", *[qcol(c) for c in others]).agg(F.min(row).alias("__first"))
    return alone.unionByName(same.select("__first.row.*"))


def data_prep(df: DataFrame, cols_to_remove: Sequence[str] = (), prop_required_columns: float = 0.5,
              prop_required_rows: float = 0.75) -> DataFrame:
    """Remove named columns, then drop sparse columns and rows."""
    from tabprep.functions.columns import remove_columns

    return handle_missing_values(remove_columns(df, cols_to_remove), prop_required_columns, prop_required_rows)


@dataclass
class MedianImputer:
    """Median (interpolated) learned on training rows, filled into any split."""

    medians: dict[str, float | None]

    @classmethod
    def fit(cls, train: DataFrame, columns: Sequence[str]) -> "MedianImputer":
        q = collect_quantiles(train, list(columns), [0.5])
        return cls({c: q[c][0] for c in columns})

    def table(self, spark) -> DataFrame:
        return spark.createDataFrame(list(self.medians.items()), "column_name string, median double")

    @classmethod
    def read(cls, table: DataFrame) -> "MedianImputer":
        return cls({r.column_name: r.median for r in table.collect()})

    def transform(self, df: DataFrame) -> DataFrame:
        repl = {}
        for c, m in self.medians.items():
            if m is None:
                continue
            dt = df.schema[c].dataType
            repl[c] = F.coalesce(value(df, c), F.lit(float(m))).cast(dt)
        out = df.withColumns(repl) if repl else df
        for c in repl:
            out = out.withMetadata(c, df.schema[c].metadata)
        return out


def iqr_fences(df: DataFrame, columns: Sequence[str], k: float = 1.5, method: str = "exact") -> dict[str, tuple]:
    """``{column: (q1, q3, lower, upper)}`` with fences ``q1 - k IQR`` and ``q3 + k IQR``."""
    q = collect_quantiles(df, list(columns), [0.25, 0.75], method=method)
    out = {}
    for c in columns:
        q1, q3 = q[c]
        if q1 is None:
            out[c] = (None, None, None, None)
        else:
            iqr = q3 - q1
            out[c] = (q1, q3, q1 - k * iqr, q3 + k * iqr)
    return out


def fences_in_turn(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> dict[str, tuple[float | None, float | None]]:
    """Lower and upper fence of each column, from the rows that lie within those of the columns before it.

    Column order matters.  A column without values has no fences.
    """
    fences = {}
    for c in columns:
        fences[c] = iqr_fences(df, [c], k)[c][2:]
        df = df.where(within_fences(df, {c: fences[c]}))
    return fences


def within_fences(df: DataFrame, fences: dict[str, tuple[float | None, float | None]]) -> Column:
    """Whether all columns lie strictly between their fences.  Missing values don't, nor does
    anything where a column has no fences."""
    inside = [F.lit(False) if lo is None else strictly_between(df, c, lo, hi) for c, (lo, hi) in fences.items()]
    return reduce(Column.__and__, inside, F.lit(True))


def remove_outliers(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> DataFrame:
    """Column by column, keep rows with ``q1 - k IQR < x < q3 + k IQR`` (strict).

    Quartiles are recomputed on the rows that survive the previous columns, so
    column order matters.  Rows with a missing value in a column go; a zero
    IQR keeps nothing.  Each pair of fences becomes a literal filter.
    """
    return df.where(within_fences(df, fences_in_turn(df, columns, k)))


def strictly_between(df: DataFrame, column: str, lo: float, hi: float):
    """``lo < x < hi`` written on the stored column so the scan can apply it.

    Missing values fail it (NaN compares above every number).  For integer
    columns the fences become the equivalent integer bounds, which keeps the
    comparison in the column's own type.
    """
    import math

    from pyspark.sql import types as T

    dt = df.schema[column].dataType
    x = qcol(column)
    if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return (x > F.lit(math.floor(lo)).cast(dt)) & (x < F.lit(math.ceil(hi)).cast(dt))
    return (x > F.lit(float(lo))) & (x < F.lit(float(hi)))


def upper_fences(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> dict[str, float | None]:
    return {c: v[3] for c, v in iqr_fences(df, columns, k).items()}


def add_upper_outlier_columns(df: DataFrame, columns: Sequence[str] | None = None, k: float = 1.5,
                              suffix: str = "_outliers") -> DataFrame:
    """Append ``max(x - (q3 + k IQR), 0)`` per numeric column; missing stays missing.

    All fences come from one quantile computation; one projection adds the columns.
    """
    cols = list(columns) if columns is not None else numeric_columns(df)
    fences = upper_fences(df, cols, k)
    new = {}
    for c in cols:
        u = fences[c]
        x = value(df, c)
        new[c + suffix] = F.when(x.isNotNull(), F.greatest(x - F.lit(u), F.lit(0.0))) if u is not None else F.lit(None).cast("double")
    return df.withColumns(new)


def outlier_report(df_with_excess: DataFrame, excess_columns: Sequence[str], names: Sequence[str] | None = None) -> DataFrame:
    """Per excess column: how many rows lie above the fence and the
    distribution (mean, std, min, quartiles, max) of those positive excesses."""
    names = list(names) if names is not None else list(excess_columns)
    pos = df_with_excess.select(*[F.when(qcol(c) > 0, qcol(c)).alias(n) for c, n in zip(excess_columns, names)])
    d = describe(pos, names)
    return d.select("column_name", F.col("count").alias("n_outliers"), "mean", "std", "min",
                    F.col("q25").alias("q1"), F.col("q50").alias("median"), F.col("q75").alias("q3"), "max")


__all__ = [
    "drop_sparse_columns", "drop_sparse_rows", "handle_missing_values", "drop_incomplete_rows", "drop_duplicates",
    "data_prep", "MedianImputer", "iqr_fences", "remove_outliers", "add_upper_outlier_columns", "outlier_report",
    "quantile_table",
]
