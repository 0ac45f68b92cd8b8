"""Least squares, regression errors against the mean baseline, and feature
selection (univariate F scores and recursive elimination).

The data are reduced in one Spark pass to the means and the covariance
matrix of features and target; fitting, and every round of recursive
elimination, then solves a small matrix on the driver without rescanning.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.functions.columns import value


def complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for c in columns:
        cond = cond & value(df, c).isNotNull()
    return df.where(cond)


@dataclass
class Moments:
    """Count, means and population covariance matrix of ``columns``."""

    columns: list[str]
    n: int
    mean: np.ndarray
    cov: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "Moments":
        cols = list(columns)
        k = len(cols)
        aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(value(df, c)).alias(f"m{i}") for i, c in enumerate(cols)]
        for i in range(k):
            for j in range(i, k):
                aggs.append(F.covar_pop(value(df, cols[i]), value(df, cols[j])).alias(f"c{i}_{j}"))
        row = df.agg(*aggs).first()
        mean = np.array([row[f"m{i}"] or 0.0 for i in range(k)], dtype=float)
        cov = np.zeros((k, k))
        for i in range(k):
            for j in range(i, k):
                cov[i, j] = cov[j, i] = row[f"c{i}_{j}"] or 0.0
        return cls(cols, int(row["n"]), mean, cov)

    def ols(self, features: Sequence[str], target: str) -> tuple[float, dict[str, float]]:
        """Intercept and coefficients of least squares with an intercept;
        minimum-norm slopes when the design is singular."""
        idx = [self.columns.index(f) for f in features]
        t = self.columns.index(target)
        sxx = self.cov[np.ix_(idx, idx)]
        sxy = self.cov[idx, t]
        # Columns of very different size are compared on one scale, so small ones aren't taken for rounding.
        size = np.sqrt(np.diag(sxx))
        size = np.where(size > 0, size, 1.0)
        beta = np.linalg.pinv(sxx / np.outer(size, size), rcond=1e-12, hermitian=True) @ (sxy / size) / size if idx else np.zeros(0)
        intercept = float(self.mean[t] - (self.mean[idx] @ beta if idx else 0.0))
        return intercept, {f: float(b) for f, b in zip(features, beta)}


@dataclass
class LinearModel:
    intercept: float
    coefficients: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str], target: str) -> "LinearModel":
        rows = complete_rows(df, [*features, target])
        m = Moments.of(rows, [*features, target])
        b0, b = m.ols(features, target)
        return cls(b0, b)

    def predict(self, df: DataFrame):
        expr = F.lit(self.intercept)
        for f, b in self.coefficients.items():
            expr = expr + F.lit(b) * value(df, f)
        return expr

    def table(self, spark) -> DataFrame:
        rows = [("intercept", self.intercept)] + list(self.coefficients.items())
        return spark.createDataFrame(rows, "term string, coefficient double")


def regression_errors(df: DataFrame, y: str, yhat: str) -> DataFrame:
    """One row: n, sse, ess, tss (= sse + ess), mse, rmse, the mean baseline's
    sse and rmse, r2 against the baseline and whether the model is better."""
    Y, P = F.col(y).cast("double"), F.col(yhat).cast("double")
    agg = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.pow(Y - P, 2)).alias("sse"),
        F.var_pop(P).alias("vp"), F.avg(P).alias("mp"), F.avg(Y).alias("my"),
        F.var_pop(Y).alias("vy"),
    )
    n = F.col("n").cast("double")
    ess = n * (F.col("vp") + F.pow(F.col("mp") - F.col("my"), 2))
    base = n * F.col("vy")
    out = agg.select(
        "n", "sse", ess.alias("ess"),
        (F.col("sse") + ess).alias("tss"),
        F.try_divide(F.col("sse"), n).alias("mse"),
        F.sqrt(F.try_divide(F.col("sse"), n)).alias("rmse"),
        base.alias("baseline_sse"),
        F.sqrt(F.try_divide(base, n)).alias("baseline_rmse"),
        (1.0 - F.try_divide(F.col("sse"), base)).alias("r2"),
        (F.col("sse") < base).alias("better"),
    )
    return out


def baseline_mean_errors(df: DataFrame, y: str) -> DataFrame:
    """SSE, MSE and RMSE of predicting the (exact) mean."""
    Y = F.col(y).cast("double")
    return df.agg(F.count(F.lit(1)).alias("n"), F.var_pop(Y).alias("mse")).select(
        "n", (F.col("n") * F.col("mse")).alias("sse"), "mse", F.sqrt("mse").alias("rmse"))


def select_kbest(m: Moments, features: Sequence[str], target: str, k: int) -> tuple[list[str], dict[str, float]]:
    """Top-k features by ``F = r^2/(1-r^2) (n-2)``; ties go to the earlier feature.
    A constant feature scores NaN."""
    t = m.columns.index(target)
    scores = {}
    for f in features:
        i = m.columns.index(f)
        den = np.sqrt(m.cov[i, i] * m.cov[t, t])
        r = m.cov[i, t] / den if den > 0 else float("nan")
        # A constant feature has no correlation, so no score, and ranks last.
        scores[f] = float("inf") if abs(r) >= 1 else r * r / (1 - r * r) * (m.n - 2)
    order = sorted(range(len(features)), key=lambda i: (-(scores[features[i]] if scores[features[i]] == scores[features[i]] else -np.inf), i))
    chosen = {features[i] for i in order[:k]}
    return [f for f in features if f in chosen], scores


def rfe(m: Moments, features: Sequence[str], target: str, k: int) -> list[str]:
    """Recursive elimination on unscaled least-squares coefficients: drop the
    feature with the smallest absolute coefficient until ``k`` remain
    (ties drop the later feature).  No rescans: each round solves a sub-matrix."""
    remaining = list(features)
    while len(remaining) > k:
        _, coef = m.ols(remaining, target)
        weakest = min(range(len(remaining)), key=lambda i: (abs(coef[remaining[i]]), -i))
        remaining.pop(weakest)
    return remaining


def feature_selection(df: DataFrame, features: Sequence[str], target: str, k: int) -> DataFrame:
    """Rows ``(method, feature, selected, f_statistic)`` for 'kbest' and 'rfe'
    over rows where the target and all features are present."""
    rows = complete_rows(df, [*features, target])
    m = Moments.of(rows, [*features, target])
    kb, scores = select_kbest(m, features, target, k)
    rf = rfe(m, features, target, k)
    out = [("kbest", f, f in kb, float(scores[f])) for f in features] + [("rfe", f, f in rf, None) for f in features]
    return df.sparkSession.createDataFrame(out, "method string, feature string, selected boolean, f_statistic double")
