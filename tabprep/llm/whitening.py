"""Whitening of vectors, fitted on distinct vectors.

Vectors are put on a grid of whole numbers, so equal ones can be grouped and
counted.  The covariance is summed over the distinct vectors, each weighted by
its count or by one.  Each distinct vector is projected once, and the rows of the
table get the result by a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.common import read, stored

#: Components that hold less than this share of the variance count as constant.
CONSTANT = 1e-9
#: A vector with more than one in so many rows is joined by broadcast, so there are fewer than that.
HOT_SHARE = 1000
RESULT = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)


def _totals(vectors: DataFrame, kind: str) -> tuple[int, np.ndarray]:
    """Sum of the weights, and weighted sum of each dimension of ``v``, of type ``kind``."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                w = b["weight"].to_numpy()
                sums = (np.stack(b["v"].to_numpy()) * w[:, None]).sum(axis=0)
                yield pd.DataFrame({"i": np.arange(len(sums)), "weight": w.sum(), "total": sums})

    parts = vectors.select("v", "weight").mapInPandas(add, f"i int, weight long, total {kind}")
    rows = parts.groupBy("i").agg(F.sum("weight").alias("weight"), F.sum("total").alias("total")).orderBy("i").collect()
    return rows[0]["weight"], np.array([r["total"] for r in rows])


def covariance(vectors: DataFrame, total_weight: int, mean: np.ndarray) -> np.ndarray:
    """Weighted population covariance of ``v``; ``mean`` is taken off before multiplying.

    A task passes on one matrix, whatever the number of its rows.
    """

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summed = np.zeros((len(mean), len(mean)))
        for b in batches:
            if len(b):
                centred = np.stack(b["v"].to_numpy()) - mean
                summed += (centred * b["weight"].to_numpy()[:, None]).T @ centred
        i, j = np.triu_indices(len(mean))
        yield pd.DataFrame({"i": i, "j": j, "value": summed[i, j]})

    parts = vectors.select("v", "weight").mapInPandas(multiply, "i int, j int, value double")
    found = np.zeros((len(mean), len(mean)))
    for r in parts.groupBy("i", "j").agg(F.sum("value").alias("value")).collect():
        found[r.i, r.j] = found[r.j, r.i] = r.value / total_weight
    return found


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Exact sum of ``(n x - sums)^2`` for each row of ``x``; None where it exceeds a long."""
    largest = n * max(-int(x.min()), int(x.max())) + max(abs(int(s)) for s in sums)
    if largest**2 * x.shape[1] >= 2**63:
        x, sums = x.astype(object), sums.astype(object)
    found = ((n * x - sums) ** 2).sum(axis=1)
    return [int(v) if v < 2**63 else None for v in found]


def whiten(vectors: DataFrame, components: int = 4, steps: int = 256, by_count: bool = False) -> DataFrame:
    """The rows of ``vectors`` (``vec_id, embedding``) along their principal components, each with variance one.

    Entries are rounded down to whole ``1/steps``.  Returns one row per vector and
    component (numbered from 1 by falling variance): ``vec_id, component, n`` (the
    weight of the fit), ``deviation`` (squared distance from the mean, times the square of ``n``, in
    steps; null beyond a long), ``whitened``, ``explained`` (the component's share of the
    variance) and ``identity_error`` (how far the covariance of the results is from
    the identity at most).  Distinct vectors weigh one each, or with ``by_count`` as
    much as they have rows.

    Left out are vectors that are null or hold null, infinite or undefined entries,
    and those whose length isn't the commonest.  Along components without variance ``whitened`` is
    null.  Repeated rows and ids stay.  A table without usable vectors gives no rows.
    """
    spark = vectors.sparkSession
    finite = lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) != F.lit(float("inf")))
    entries = F.col("embedding").cast("array<double>")
    rows = vectors.where("embedding is not null").where(F.forall(entries, finite)).select(
        "vec_id", F.transform(entries, lambda e: F.floor(e * steps)).alias("v")
    )
    counted = stored(rows.groupBy("v").agg(F.count("*").alias("copies")))
    widths = counted.groupBy(F.size("v").alias("width")).agg(F.sum("copies").alias("rows")).where("width > 0")
    common = widths.orderBy(F.desc("rows"), F.desc("width")).first()
    if common is None:
        return spark.createDataFrame([], RESULT)
    distinct = counted.where(F.size("v") == common["width"]).withColumn(
        "weight", F.col("copies") if by_count else F.lit(1).cast("long")
    )

    n, sums = _totals(distinct, "long")
    mean = sums / n
    found = covariance(distinct, n, mean)
    values, directions = np.linalg.eigh(found)
    chosen = np.argsort(-values)[:components]
    variance, trace = values[chosen], np.trace(found)
    directions = directions[:, chosen]
    # The largest entry of a direction is positive, so that reruns agree on the sign.
    directions = directions * np.sign(directions[np.abs(directions).argmax(axis=0), np.arange(len(chosen))])
    varies = variance > CONSTANT * trace
    scaled = directions[:, varies] / np.sqrt(variance[varies])

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                x = np.stack(b["v"].to_numpy())
                b["deviation"] = pd.Series(_deviations(x, n, sums), index=b.index, dtype="Int64")
                b["whitened"] = list((x - mean) @ scaled)
                yield b

    columns = "v array<long>, copies long, weight long, deviation long, whitened array<double>"
    whitened = stored(distinct.mapInPandas(project, columns))
    error = None
    if varies.any():
        results = whitened.select(F.col("whitened").alias("v"), "weight")
        _, centre = _totals(results, "double")
        error = float(np.abs(covariance(results, n, centre / n) - np.eye(int(varies.sum()))).max())

    hot = F.col("copies") * HOT_SHARE > common["rows"]
    about = whitened.select("v", "deviation", "whitened", hot.alias("hot"))
    looked_up = rows.join(F.broadcast(about.where("hot")), "v", "left")
    both = looked_up.where("hot").unionByName(looked_up.where("hot is null").select("vec_id", "v").join(about.where("not hot"), "v"))
    each = F.array(*[
        F.struct(
            F.lit(k + 1).alias("component"),
            F.get("whitened", F.lit(k)).alias("whitened"),
            F.lit(float(variance[k] / trace) if trace else None).cast("double").alias("explained"),
        )
        for k in range(len(chosen))
    ])
    return both.select("vec_id", "deviation", F.explode(each).alias("c")).select(
        "vec_id", "c.component", F.lit(int(n)).cast("long").alias("n"), "deviation", "c.whitened", "c.explained",
        F.lit(error).cast("double").alias("identity_error"),
    )


def embeddings_whitened(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector along the four strongest components of the distinct vectors."""
    return whiten(read(spark, data_dir, "embeddings"))
