"""Table and column profiles: shape, column inventory, describe, value
counts, distinct counts, missing-value reports and a one-call summary.

Every profile is one or two aggregate passes whatever the number of columns:
columns are unpivoted into a long ``(column_name, value)`` form (a narrow
projection) and aggregated together, instead of one job per column.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabprep.functions.binning import bin_right_closed, binned_long, exact_value_count_edges, value_count_edges
from tabprep.functions.columns import (
    category_columns,
    is_floating,
    join_null_safe,
    numeric_columns,
    qcol,
    unpivot_values,
    value,
)
from tabprep.functions.quantiles import quantile_table

DESCRIBE_PROBS = (0.25, 0.5, 0.75)


def _names_df(df: DataFrame, names: Sequence[str]) -> DataFrame:
    schema = T.StructType([T.StructField("position", T.IntegerType()), T.StructField("column_name", T.StringType())])
    return df.sparkSession.createDataFrame([(i + 1, n) for i, n in enumerate(names)], schema)


def is_missing(df: DataFrame, name: str) -> Column:
    """NULL, or NaN for floating columns."""
    c = qcol(name)
    if is_floating(df.schema[name].dataType):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def table_shape(df: DataFrame, name: str | None = None) -> DataFrame:
    """One row: row count and column count."""
    out = df.agg(F.count(F.lit(1)).alias("n_rows")).withColumn("n_columns", F.lit(len(df.columns)))
    if name is not None:
        out = out.select(F.lit(name).alias("table_name"), "n_rows", "n_columns")
    return out


def table_info(df: DataFrame) -> DataFrame:
    """Position, name, Spark type and non-null count of every column (one pass)."""
    fields = df.schema.fields
    counts = df.agg(*[F.count(qcol(f.name)).alias(f"c{i}") for i, f in enumerate(fields)])
    arr = F.array(*[
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"c{i}").alias("non_null"),
        )
        for i, f in enumerate(fields)
    ])
    return counts.select(F.inline(arr))


def describe(df: DataFrame, columns: Sequence[str] | None = None, by: Iterable[str] = (), method: str = "exact") -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per numeric column.

    Statistics skip NULL/NaN; all are NULL for a column without values (count 0).
    Two passes over the data in total (moments ride on the quantile sketch pass).
    """
    by = list(by)
    cols = list(columns) if columns is not None else numeric_columns(df, exclude=by)
    extra = [
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    ]
    wide = quantile_table(df, cols, DESCRIBE_PROBS, ["q25", "q50", "q75"], by=by, method=method, extra=extra)
    out_cols = [F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("count"), "mean", "std", "min", "q25", "q50", "q75", "max"]
    if by:
        return wide.select(*[qcol(b) for b in by], "column_name", *out_cols)
    names = _names_df(df, cols)
    return names.join(wide, "column_name", "left").orderBy("position").select("column_name", *out_cols)


def value_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Frequency of every non-null value of each column, compared exactly as text.

    One shuffle for all columns: ``(column_name, value)`` pairs are counted
    with map-side combining, so a value held by most rows costs one row per task.
    """
    cols = list(columns) if columns is not None else category_columns(df)
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), qcol(c).cast("string").alias("value")) for c in cols])
    long = df.select(F.inline(arr)).where(F.col("value").isNotNull())
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def min_max(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Minimum and maximum of each column (NULL/NaN skipped), brought to the driver."""
    row = df.agg(*[F.min(value(df, c)).alias(f"lo{i}") for i, c in enumerate(columns)],
                 *[F.max(value(df, c)).alias(f"hi{i}") for i, c in enumerate(columns)]).first()
    return {c: (row[f"lo{i}"], row[f"hi{i}"]) for i, c in enumerate(columns)}


def value_counts_binned(df: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Counts in equal-width right-closed bins, the minimum counted in bin 1;
    empty bins included.  Columns: bin, lower, upper, n."""
    lo, hi = min_max(df, [column])[column]
    schema = "bin int, lower double, upper double"
    spark = df.sparkSession
    if lo is None:
        return spark.createDataFrame([], schema + ", n long")
    edges = value_count_edges(lo, hi, bins)
    all_bins = spark.createDataFrame([(i + 1, edges[i], edges[i + 1]) for i in range(bins)], schema)
    counts = df.select(bin_right_closed(value(df, column), edges).alias("bin")).where(F.col("bin").isNotNull()) \
        .groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    return all_bins.join(F.broadcast(counts), "bin", "left").select(
        "bin", "lower", "upper", F.coalesce("n", F.lit(0)).cast("long").alias("n")).orderBy("bin")


def plain_number(x: Column) -> Column:
    """A number as text without exponent and needless zeros: ``1962``, ``0.5``."""
    text = F.when(x == F.floor(x), x.cast("decimal(38,0)").cast("string")).otherwise(
        F.regexp_replace(x.cast("decimal(38,15)").cast("string"), "0+$", ""))
    return F.coalesce(text, x.cast("string"))


def value_distributions(df: DataFrame, exclude: Sequence[str] = (), bins: int = 10) -> DataFrame:
    """How the values of each column are spread: ``column_name, value, bin, lower, upper, n``.

    Text, dates and columns marked as categories give one row per value.  Other numbers
    give one row per equal-width bin, empty ones included; a value on an edge belongs to
    the lower bin.  Missing values aren't counted.  All columns of a kind are counted in one pass.
    """
    dates = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DateType, T.TimestampType, T.TimestampNTZType))]
    named = [c for c in df.columns if c not in exclude and (c in dates or c in category_columns(df))]
    numbers = [c for c in numeric_columns(df, exclude=exclude, include_categorical=False)]
    text = {c: plain_number(value(df, c)) for c in named if c in numeric_columns(df)}
    counted = value_counts(df.withColumns(text) if text else df, named) if named else None
    ranges = {c: r for c, r in (min_max(df, numbers) if numbers else {}).items() if r[0] is not None}
    schema = "column_name string, value string, bin int, lower double, upper double, n long"
    out = df.sparkSession.createDataFrame([], schema)
    if ranges:
        shown = {c: value_count_edges(*r, bins) for c, r in ranges.items()}
        found = binned_long(df, list(ranges), {c: exact_value_count_edges(*r, bins) for c, r in ranges.items()}, "right")
        found = found.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("n"))
        rows = [(c, None, i + 1, e[i], e[i + 1]) for c, e in shown.items() for i in range(bins)]
        every = df.sparkSession.createDataFrame(rows, schema.rsplit(",", 1)[0])
        out = every.join(found, ["column_name", "bin"], "left").select(
            "column_name", "value", "bin", "lower", "upper", F.coalesce("n", F.lit(0)).cast("long").alias("n"))
    return out if counted is None else out.unionByName(counted, allowMissingColumns=True)


def repeated_columns(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Pairs of columns that say the same in other words: ``col_a, col_b, n_values``.

    Any two rows that agree in one column agree in the other.  NULL is a value like any other.  Constant columns,
    and those where no value but NULL occurs twice, are left out.

    Columns that repeat each other have the same counts of values, so these are compared first.  Only
    for pairs that pass, the combinations of both columns' values are counted.
    """
    cols = [c for c in df.columns if c not in exclude]
    keys = df.select(*[_distinct_key(df, c).alias(f"k{i}") for i, c in enumerate(cols)])
    long = keys.select(F.inline(F.array(*[F.struct(F.lit(i).alias("i"), F.col(f"k{i}").alias("v")) for i in range(len(cols))])))
    counts = long.groupBy("i", "v").agg(F.count(F.lit(1)).alias("n"))
    about = counts.groupBy("i").agg(
        F.count(F.lit(1)).alias("n_values"), F.sum(F.xxhash64("n").cast("decimal(38,0)")).alias("shape"),
        F.max(F.when(F.col("v").isNotNull(), F.col("n"))).alias("most")).where("n_values > 1 and most > 1").collect()
    alike = [(a.i, b.i, a.n_values) for a in about for b in about
             if a.i < b.i and (a.n_values, a.shape) == (b.n_values, b.shape)]
    schema = "a int, b int, n_values long"
    names = lambda at: F.get(F.array(*[F.lit(c) for c in cols]), F.col(at))
    if not alike:
        return df.sparkSession.createDataFrame([], "col_a string, col_b string, n_values long")
    both = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(f"k{a}").alias("va"), F.col(f"k{b}").alias("vb"))
                     for a, b, _ in alike])
    found = keys.select(F.inline(both)).distinct().groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_values"))
    return found.join(F.broadcast(df.sparkSession.createDataFrame(alike, schema)), ["a", "b", "n_values"]).select(
        names("a").alias("col_a"), names("b").alias("col_b"), "n_values")


def _distinct_key(df: DataFrame, name: str) -> Column:
    """Text form that is equal exactly when values are equal (floats by value:
    -0.0 and 0.0 share a key)."""
    c = qcol(name)
    if is_floating(df.schema[name].dataType):
        c = F.when(c == 0, F.lit(0.0)).otherwise(c)
    return c.cast("string")


def count_distinct(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Exact number of distinct non-null values per column (floats compare by value).

    Columns are unpivoted to ``(column_name, value text)``; distinct pairs are
    found by one aggregation (combined map-side) and counted per column, so
    the cost does not multiply by the number of columns as separate
    distinct aggregates would.
    """
    cols = list(columns) if columns is not None else df.columns
    tmp = [f"__d{i}" for i in range(len(cols))]
    wide = df.select(*[_distinct_key(df, c).alias(t) for c, t in zip(cols, tmp)])
    long = wide.unpivot([], tmp, "__c", "v").where(F.col("v").isNotNull())
    per = long.distinct().groupBy("__c").agg(F.count(F.lit(1)).alias("n_distinct"))
    names = df.sparkSession.createDataFrame([(t, c, i) for i, (c, t) in enumerate(zip(cols, tmp))],
                                            "__c string, column_name string, __pos int")
    return names.join(per, "__c", "left").orderBy("__pos").select(
        "column_name", F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of one column, NULL included when present."""
    return df.select(qcol(column)).distinct()


def nulls_by_col(df: DataFrame, count_name: str = "num_rows_missing", pct_name: str = "percent_rows_missing") -> DataFrame:
    """Missing count and percent (0-100) per column, most missing first.

    One aggregate pass; the percent is NULL for an empty table.
    """
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("__n"),
                 *[F.count_if(is_missing(df, c)).alias(f"m{i}") for i, c in enumerate(cols)])
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias(count_name)) for i, c in enumerate(cols)])
    long = agg.select("__n", F.inline(arr))
    return long.select(
        "column_name", qcol(count_name),
        F.try_divide(F.col(count_name) * 100.0, F.col("__n").cast("double")).alias(pct_name),
    ).orderBy(F.desc_nulls_last(pct_name), "column_name")


def missing_value_summary(df: DataFrame) -> DataFrame:
    """``nulls_by_col`` labelled num_missing / percent_missing."""
    return nulls_by_col(df, "num_missing", "percent_missing")


def nulls_by_row(df: DataFrame, key: str | Sequence[str], sort: bool = True) -> DataFrame:
    """Per row: number and percent of its columns that are missing.

    A projection (no join); every column counts, keys included.  With
    ``sort`` the result is ordered most incomplete first, then by key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = df.columns
    n_missing = sum(is_missing(df, c).cast("int") for c in cols)
    out = df.select(*[qcol(k) for k in keys], n_missing.cast("int").alias("num_cols_missing"))
    out = out.withColumn("percent_cols_missing", F.col("num_cols_missing") * 100.0 / float(len(cols)))
    if sort:
        out = out.orderBy(F.desc("num_cols_missing"), *[qcol(k).asc() for k in keys])
    return out


def group_profile(df: DataFrame, by: str | Sequence[str], columns: Sequence[str], stats=("mean", "min", "max"),
                  count_name: str = "n_rows") -> DataFrame:
    """Per group: row count and mean/min/max of each column (NULL/NaN skipped)."""
    keys = [by] if isinstance(by, str) else list(by)
    fns = {"mean": F.avg, "min": F.min, "max": F.max}
    aggs = [F.count(F.lit(1)).alias(count_name)]
    for c in columns:
        for s in stats:
            aggs.append(fns[s](value(df, c)).alias(f"{c}_{s}"))
    return df.groupBy(*[qcol(k) for k in keys]).agg(*aggs)


def summarize(df: DataFrame, key: str | Sequence[str], head_rows: int = 3, bins: int = 10) -> DataFrame:
    """One-call overview as a long table ``(section, column_name, item, value)``.

    Sections: ``head`` (first rows by key), ``info`` (type and non-null count),
    ``describe`` (numeric statistics), ``value_counts`` (text columns and those
    tagged categorical), ``binned_counts`` (other numeric columns, equal-width
    bins named by their edges, empty ones included),
    ``missing_by_column`` and ``missing_by_row`` (rows grouped by how many
    columns they miss).  Values are rendered as text.

    Passes over the data: two for ``describe`` (whose min and max also give
    the bin edges), one for the missing counts (which also give the non-null
    counts), one each for value counts, binned counts, per-row missingness
    and the head.
    """
    keys = [key] if isinstance(key, str) else list(key)
    spark = df.sparkSession
    parts = []
    head = df.orderBy(*[qcol(k) for k in keys]).limit(head_rows)
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), qcol(c).cast("string").alias("value")) for c in df.columns])
    parts.append(head.select(F.concat_ws(",", *[qcol(k).cast("string") for k in keys]).alias("item"), F.inline(arr))
                 .select(F.lit("head").alias("section"), "column_name", "item", "value"))
    cols = df.columns
    m = df.agg(F.count(F.lit(1)).alias("__n"),
               *[F.count_if(is_missing(df, c)).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    total = m["__n"]
    rows = []
    for i, f in enumerate(df.schema.fields):
        miss = m[f"m{i}"]
        rows.append(("missing_by_column", f.name, "num_missing", str(miss)))
        rows.append(("missing_by_column", f.name, "percent_missing", str(100.0 * miss / total) if total else None))
        rows.append(("info", f.name, "data_type", f.dataType.simpleString()))
        rows.append(("info", f.name, "non_null", str(total - miss)))
    num = numeric_columns(df, exclude=keys, include_categorical=False)
    if num:
        stats = ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]
        d = describe(df, num).collect()
        edges = {}
        for r in d:
            for s_ in stats:
                rows.append(("describe", r.column_name, s_, None if r[s_] is None else str(r[s_])))
            if r["min"] is not None:
                edges[r.column_name] = value_count_edges(r["min"], r["max"], bins)
        if edges:
            names = [(c, i + 1, f"({x[i]}, {x[i + 1]}]") for c, x in edges.items() for i in range(bins)]
            counts = binned_long(df, list(edges), edges, "right").groupBy("column_name", "bin").count()
            b = spark.createDataFrame(names, "column_name string, bin int, item string").join(counts, ["column_name", "bin"], "left")
            parts.append(b.select(F.lit("binned_counts").alias("section"), "column_name", "item",
                                  F.coalesce("count", F.lit(0)).cast("string").alias("value")))
    txt = category_columns(df, exclude=keys)
    if txt:
        vc = value_counts(df, txt)
        parts.append(vc.select(F.lit("value_counts").alias("section"), "column_name", F.col("value").alias("item"),
                               F.col("n").cast("string").alias("value")))
    r = nulls_by_row(df, keys, sort=False).groupBy("num_cols_missing").count()
    parts.append(r.select(F.lit("missing_by_row").alias("section"), F.lit(None).cast("string").alias("column_name"),
                          F.col("num_cols_missing").cast("string").alias("item"), F.col("count").cast("string").alias("value")))
    out = spark.createDataFrame(rows, "section string, column_name string, item string, value string")
    for p in parts:
        out = out.unionByName(p)
    return out
