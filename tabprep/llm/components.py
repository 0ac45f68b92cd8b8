"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.llm.common import durable


def _lowest(edges: DataFrame, key: str, other: str) -> DataFrame:
    return edges.groupBy(key).agg(F.min(other).alias("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest id that each node of ``edges(a, b)`` can reach.

    Returns ``node, component``, one row per node that has an edge to another
    node.  Each round points every node's larger neighbours, then its smaller
    ones, at the smallest node among them; the number of edges never grows and
    the number of rounds is logarithmic in the size of a component.  Rows with
    a null end and loops are ignored; an empty table gives no rows.
    """
    pairs = durable(
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        .distinct()
    )
    seen = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if tuple(state) == seen:
            return pairs.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
                pairs.select("lo", "lo").distinct()
            )
        seen = tuple(state)
        both = pairs.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(pairs.select("lo", "hi"))
        upper = (
            both.join(_lowest(both, "u", "v"), "u")
            .where("v > u")
            .select(F.col("v").alias("hi"), F.least("u", "low").alias("lo"))
            .distinct()
        )
        lower = upper.join(_lowest(upper, "hi", "lo"), "hi")
        pairs = durable(
            lower.select("hi", F.col("low").alias("lo"))
            .union(lower.where("lo > low").select("lo", "low"))
            .distinct()
        )
