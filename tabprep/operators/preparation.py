"""Preparation learned from earlier rows, stored, and applied unchanged to later ones.

What is learned are a few numbers: outlier fences, fill values, scaling ranges and
the coefficients of a linear model.  They are kept together in one small table, so that rows which arrive
later are judged and scored as the earlier ones were, whatever they look like themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.functions.columns import value
from tabprep.operators.clean import MedianImputer, fences_in_turn, within_fences
from tabprep.operators.features import MinMaxScaler
from tabprep.operators.regression import LinearModel

STORED = "version string, part string, column_name string, item string, value double"


@dataclass
class Preparation:
    """Numbers learned from the rows that ``learn`` was given.

    With no rows left inside the fences nothing is learned: no row is in range, and the
    results that need learned numbers are null.
    """

    fences: dict[str, tuple[float | None, float | None]] = field(default_factory=dict)
    medians: dict[str, float | None] = field(default_factory=dict)
    ranges: dict[str, tuple[float | None, float | None]] = field(default_factory=dict)
    coefficients: dict[str, float | None] = field(default_factory=dict)

    @classmethod
    def learn(cls, df: DataFrame, outliers: Sequence[str], fill: Sequence[str], scale: Sequence[str],
              features: Sequence[str], target: str, k: float = 1.5) -> Preparation:
        """Fences of ``outliers`` in turn; from the rows within them the medians of ``fill``, the ranges of
        ``scale`` and a least-squares model of ``target``."""
        fences = fences_in_turn(df, outliers, k)
        kept = df.where(within_fences(df, fences))
        if kept.isEmpty():
            return cls(dict.fromkeys(outliers, (None, None)), dict.fromkeys(fill), dict.fromkeys(scale, (None, None)),
                       dict.fromkeys(["intercept", *features]))
        model = LinearModel.fit(kept, features, target)
        return cls(fences, MedianImputer.fit(kept, fill).medians, MinMaxScaler.fit(kept, scale).ranges,
                   {"intercept": model.intercept, **model.coefficients})

    def table(self, spark: SparkSession) -> DataFrame:
        """One row per learned number; ``version`` is the same for equal numbers."""
        rows = [("fence", c, item, v) for c, pair in self.fences.items() for item, v in zip(("lower", "upper"), pair)]
        rows += [("median", c, "median", v) for c, v in self.medians.items()]
        rows += [("range", c, item, v) for c, pair in self.ranges.items() for item, v in zip(("min", "max"), pair)]
        rows += [("model", c, "coefficient", v) for c, v in self.coefficients.items()]
        rows = [(part, c, item, None if v is None else float(v)) for part, c, item, v in rows]
        version = hashlib.sha256(repr(rows).encode()).hexdigest()[:12]
        return spark.createDataFrame([(version, *r) for r in rows], STORED).coalesce(1)

    @classmethod
    def read(cls, table: DataFrame) -> Preparation:
        """The preparation that ``table`` holds; several versions in one table are an error."""
        rows = table.collect()
        if len({r.version for r in rows}) > 1:
            raise ValueError("the table holds more than one version")
        numbers = {(r.part, r.column_name, r["item"]): r.value for r in rows}
        columns = lambda part: list(dict.fromkeys(r.column_name for r in rows if r.part == part))
        pair = lambda part, c, low, high: (numbers[part, c, low], numbers[part, c, high])
        # Fences don't depend on their order once they are learned.
        return cls({c: pair("fence", c, "lower", "upper") for c in columns("fence")},
                   {c: numbers["median", c, "median"] for c in columns("median")},
                   {c: pair("range", c, "min", "max") for c in columns("range")},
                   {c: numbers["model", c, "coefficient"] for c in columns("model")})

    def apply(self, df: DataFrame) -> DataFrame:
        """``df`` with ``in_range``, filled columns, ``<column>_scaled`` and ``predicted_value``.

        A row is in range if all fenced columns are present and strictly within their fences.  No row is
        dropped, and nothing is learned from ``df``.
        """
        slopes = {c: b for c, b in self.coefficients.items() if c != "intercept"}
        known = None not in self.coefficients.values()
        predicted = LinearModel(self.coefficients["intercept"], slopes).predict(df) if known else F.lit(None).cast("double")
        scaler = MinMaxScaler(self.ranges)
        return df.withColumns({
            "in_range": F.coalesce(within_fences(df, self.fences), F.lit(False)),
            **{f"{c}_scaled": scaler.expr(df, c) for c in self.ranges},
            "predicted_value": predicted,
            **{c: F.coalesce(value(df, c), F.lit(m).cast("double")) for c, m in self.medians.items()},
        })
