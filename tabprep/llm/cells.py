"""All pairs of rows with a common key, split into cells of bounded size.

The rows of a key are dealt into blocks by a hash of their id.  A cell holds
one block or two, so every pair of rows meets in exactly one cell, and a key
with many rows is spread over many cells.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def into_cells(rows: DataFrame, keys: list[str], row_id: str, block_rows: int) -> DataFrame:
    """``rows`` of keys that have two or more, with ``lo, hi, block``.

    ``lo`` and ``hi`` are the blocks of a cell and ``block`` is the row's own.
    Rows are repeated once for each block of their key.
    """
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / block_rows).cast("int")
    own = F.pmod(F.xxhash64(row_id), F.col("blocks")).cast("int")
    return (
        rows.join(sizes, keys)
        .withColumn("blocks", blocks)
        .withColumn("block", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"lo": F.least("block", "other"), "hi": F.greatest("block", "other")})
        .drop("size", "blocks", "other")
    )


def grouped(rows: DataFrame, key: str, row_id: str) -> DataFrame:
    """``rows`` with those of a key together in one partition, side by side, by their id."""
    return rows.repartition(key).sortWithinPartitions(key, row_id)


def parts(batches: Iterable[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The batches in parts of few rows, to bound what is in memory at a time."""
    for b in batches:
        for k in range(0, b.num_rows, rows):
            yield b.slice(k, rows)


def whole_groups(batches: Iterable[pa.RecordBatch], same: str, once: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups from batches sorted by group, with the groups' starts and the end.

    ``same`` names an integer column that is equal within a group and differs
    from one group to the next.  Rows must be sorted by ``once`` within a
    group; of rows that agree in both columns one is kept.
    """
    rest: pa.Table | None = None

    def cut(t: pa.Table) -> np.ndarray:
        x = t.column(same).to_numpy()
        return np.flatnonzero(np.concatenate([[True], x[1:] != x[:-1]]))

    for b in batches:
        if not b.num_rows:
            continue
        t = pa.Table.from_batches([b])
        t = pa.concat_tables([rest, t]) if rest is not None else t
        x, y = t.column(same).to_numpy(), t.column(once).to_numpy()
        again = (x[1:] == x[:-1]) & (y[1:] == y[:-1])
        if again.any():
            t = t.filter(pa.array(np.concatenate([[True], ~again])))
        starts = cut(t)
        if len(starts) > 1:
            yield t.slice(0, starts[-1]), starts
        rest = t.slice(starts[-1])
    if rest is not None:
        yield rest, np.array([0, rest.num_rows])


SMALL = 32
SLICE = 64


def pairs(starts: np.ndarray, lo: np.ndarray, hi: np.ndarray, block: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The pairs of rows that meet in the cells of a table, some thousands at a time.

    Cells of few rows are taken together, those of equal size at once; larger
    ones by themselves, in slices.
    """
    size = np.diff(starts)
    few = (size <= SMALL) & (lo[starts[:-1]] == hi[starts[:-1]])
    for n in np.unique(size[few & (size > 1)]):
        i, j = np.triu_indices(n, 1)
        first = starts[:-1][few & (size == n)]
        for k in range(0, len(first), 2000):
            yield (first[k : k + 2000, None] + i).ravel(), (first[k : k + 2000, None] + j).ravel()
    for g in np.flatnonzero(~few):
        a, b = starts[g], starts[g + 1]
        left = a + np.flatnonzero(block[a:b] == lo[a])
        right = a + np.flatnonzero(block[a:b] == hi[a])
        for k in range(0, len(left), SLICE):
            i = np.repeat(left[k : k + SLICE], len(right))
            j = np.tile(right, len(left[k : k + SLICE]))
            yield (i[i < j], j[i < j]) if lo[a] == hi[a] else (i, j)


def lowest_reached(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 the lowest node that the edges ``a, b`` lead to."""
    low = np.arange(n)
    while True:
        new = low.copy()
        np.minimum.at(new, a, low[b])
        np.minimum.at(new, b, low[a])
        new = new[new]
        if np.array_equal(new, low):
            return low
        low = new
