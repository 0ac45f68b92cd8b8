"""Near-duplicate vectors within a label, by cosine.

Vectors are rounded to one byte per component.  Products of such tiles are
cheap, and the length of what rounding took off each vector bounds how far a
product can be from the true cosine.  Only pairs that could reach the
threshold within that bound are computed again in double precision.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.cells import into_cells, lowest_reached
from tabprep.llm.common import durable, read
from tabprep.llm.components import connected_components

TILE = 1024
#: Products of one-byte numbers are exact in single precision up to this many components.
EXACT = 1024


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as bytes and a scale each, and the length of the rounding errors."""
    scale = np.abs(unit).max(axis=1) / 127
    q = np.rint(unit / scale[:, None]).astype(np.int8)
    return q, scale, np.linalg.norm(unit - q * scale[:, None], axis=1)


def close_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the pairs of ``a`` and ``b`` whose cosine is at least ``threshold``."""
    unit = [x / np.linalg.norm(x, axis=1)[:, None] for x in (a, b)]
    (qa, sa, ea), (qb, sb, eb) = map(quantise, unit)
    products = np.zeros((len(a), len(b)))
    for i in range(0, a.shape[1], EXACT):
        products += qa[:, i : i + EXACT].astype(np.float32) @ qb[:, i : i + EXACT].astype(np.float32).T
    # x = s q + e gives |x y - s q t r| <= |s q| |f| + |e| |y|, and |s q| <= 1 + |e|.
    bound = (1 + ea)[:, None] * eb[None, :] + ea[:, None] + 1e-9
    i, j = np.nonzero(products * sa[:, None] * sb[None, :] + bound >= threshold)
    exact = np.empty(len(i))
    lengths = [np.linalg.norm(x, axis=1) for x in (a, b)]
    for k in range(0, len(i), 100_000):
        p, q = i[k : k + 100_000], j[k : k + 100_000]
        exact[k : k + 100_000] = np.einsum("ij,ij->i", a[p], b[q]) / (lengths[0][p] * lengths[1][q])
    return i[exact >= threshold], j[exact >= threshold]


def near_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Links between the rows of ``vectors`` (``vec_id, embedding, label``) of equal label.

    Returns ``vec_id, n_links, component_id, kept``, one row per ``vec_id``:
    the number of other vectors whose cosine is at least ``threshold``, the
    smallest id that links lead to, and whether that is the vector's own.
    Vectors that are null, zero, or hold null, infinite or undefined numbers,
    and those without a label, link with nothing; so do vectors of different
    length.  If rows share a ``vec_id``, the one with the smallest label and
    vector counts.  Rows without an id are left out.

    Equal vectors are compared once, as one vector with a count.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    rows = vectors.where("vec_id is not null").groupBy("vec_id").agg(
        F.min(F.struct("label", F.col("embedding").cast("array<double>").alias("embedding"))).alias("v")
    ).select("vec_id", "v.*")
    rows = durable(rows.withColumn(
        "usable",
        F.coalesce(
            F.col("label").isNotNull() & F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0), F.lit(False)
        ),
    ))
    classes = durable(
        rows.where("usable").groupBy("label", "embedding").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"))
    )
    width = F.size("embedding").alias("width")
    cells = into_cells(classes.select("label", width, "embedding", "rep", "copies"), ["label", "width"], "rep", TILE)

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        x, rep, copies = np.stack(cell.embedding.to_numpy()), cell.rep.to_numpy(), cell.copies.to_numpy()
        lo, hi = cell.lo.iloc[0], cell.hi.iloc[0]
        a, b = (np.flatnonzero(cell.block.to_numpy() == k) for k in (lo, hi))
        if not len(a) or not len(b):
            return pd.DataFrame({"rep": [], "links": [], "low": []}, dtype=np.int64)
        i, j = close_pairs(x[a], x[b], threshold)
        i, j = a[i], b[j]
        if lo == hi:
            i, j = i[i < j], j[i < j]
        links = np.bincount(i, copies[j], len(x)) + np.bincount(j, copies[i], len(x))
        order = np.argsort(rep)
        place = np.argsort(order)
        low = rep[order][lowest_reached(len(x), place[i], place[j])][place]
        return pd.DataFrame({"rep": rep, "links": links.astype(np.int64), "low": low})[links > 0]

    found = durable(
        cells.groupBy("label", "width", "lo", "hi").applyInPandas(compare, "rep long, links long, low long")
    )
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("rep").alias("a"), F.col("low").alias("b")))
    about = classes.join(links, "rep", "left").join(components, F.col("rep") == F.col("node"), "left").select(
        "label", "embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "rep").alias("component_id"),
    )
    linked = rows.where("usable").join(about, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long"), "vec_id")
    return linked.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embeddings_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, component and verdict of every vector at a cosine of 0.98 or more."""
    return near_vectors(read(spark, data_dir, "embeddings"))
