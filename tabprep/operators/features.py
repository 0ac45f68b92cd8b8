"""Feature engineering: min-max scaling, one-hot indicators, labelled bins,
train/validate/test splits."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprep.functions.binning import cut
from tabprep.functions.columns import qcol, value
from tabprep.functions.split import TRAIN_VALIDATE_TEST, split_label

MAX_LEVELS = 1000


@dataclass
class MinMaxScaler:
    """``(x - min) / (max - min)`` with the range learned on training rows.

    No clipping; missing stays missing; a constant column divides by 1.
    """

    ranges: dict[str, tuple[float | None, float | None]]

    @classmethod
    def fit(cls, train: DataFrame, columns: Sequence[str]) -> "MinMaxScaler":
        row = train.agg(*[F.min(value(train, c)).alias(f"lo{i}") for i, c in enumerate(columns)],
                        *[F.max(value(train, c)).alias(f"hi{i}") for i, c in enumerate(columns)]).first()
        return cls({c: (row[f"lo{i}"], row[f"hi{i}"]) for i, c in enumerate(columns)})

    def expr(self, df: DataFrame, c: str) -> Column:
        lo, hi = self.ranges[c]
        if lo is None:
            return F.lit(None).cast("double")
        span = (hi - lo) if hi != lo else 1.0
        return (value(df, c) - F.lit(float(lo))) / F.lit(float(span))

    def transform(self, df: DataFrame, suffix: str = "") -> DataFrame:
        """Replace the columns (``suffix=''``) or append ``<col><suffix>``."""
        return df.withColumns({c + suffix: self.expr(df, c) for c in self.ranges})

    def table(self, spark) -> DataFrame:
        return spark.createDataFrame([(c, lo, hi) for c, (lo, hi) in self.ranges.items()],
                                     "column_name string, min double, max double")

    @classmethod
    def read(cls, table: DataFrame) -> "MinMaxScaler":
        return cls({r.column_name: (r.min, r.max) for r in table.collect()})


def normalized_text(c: Column) -> Column:
    """Trimmed, lower-cased text."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def one_hot(df: DataFrame, column: str, normalize: bool = True, drop_first: bool = False,
            max_levels: int = MAX_LEVELS) -> DataFrame:
    """Replace ``column`` by int indicators ``<column>_<level>`` in sorted level order.

    A missing value gives 0 in every indicator.  Levels are collected first
    (at most ``max_levels``, else an error) because they decide the schema.
    """
    src = normalized_text(qcol(column)) if normalize else qcol(column)
    levels = [r[0] for r in df.select(src.alias("v")).where(F.col("v").isNotNull()).distinct()
              .orderBy("v").limit(max_levels + 1).collect()]
    if len(levels) > max_levels:
        raise ValueError(f"{column} has more than {max_levels} levels")
    if drop_first:
        levels = levels[1:]
    ind = {f"{column}_{lv}": F.coalesce((src == F.lit(lv)).cast("int"), F.lit(0)) for lv in levels}
    keep = [qcol(c) for c in df.columns if c != column]
    return df.select(*keep, *[v.alias(k) for k, v in ind.items()])


def flag_equals(column: str, level: str, normalize: bool = True) -> Column:
    """1 when the (trimmed, lower-cased) text equals ``level``, else 0 (NULL gives 0)."""
    src = normalized_text(qcol(column)) if normalize else qcol(column)
    return F.coalesce((src == F.lit(level)).cast("int"), F.lit(0))


def cut_labelled(df: DataFrame, column: str, edges: Sequence[float], labels: Sequence[str] | None = None,
                 out: str | None = None) -> DataFrame:
    """Right-closed bins ``(lo, hi]`` with labels (default: the interval text)."""
    return df.withColumn(out or f"{column}_bin", cut(qcol(column), list(edges), labels))


def add_split(df: DataFrame, key: str, seed: int, cuts=TRAIN_VALIDATE_TEST, name: str = "split") -> DataFrame:
    """Label each row with its split from a seeded hash of the key."""
    return df.withColumn(name, split_label(key, seed, cuts))
