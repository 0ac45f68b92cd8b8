"""Repeatable row splits from a seeded hash of the key.

``randomSplit`` depends on partitioning; a hash of ``'<seed>:<key>'`` does
not.  The first 15 hex digits of the MD5 divided by 2**60 give a uniform
number in [0, 1) that Spark and DuckDB compute identically.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprep.functions.columns import qcol

TRAIN_VALIDATE_TEST = (("test", 0.20), ("validate", 0.44), ("train", 1.0))
TRAIN_TEST_70_30 = (("test", 0.30), ("train", 1.0))
#: Leading bits of a hash that name its bucket when exact cuts are looked for.
BUCKET_BITS = 12
#: A bucket of at most so many rows is sorted.
SORTED_ROWS = 100_000


def hash_unit(key: str | Sequence[str], seed: int) -> Column:
    """Uniform [0, 1) number from the key columns and the seed."""
    keys = [key] if isinstance(key, str) else list(key)
    parts = [F.lit(str(seed))] + [F.coalesce(qcol(k).cast("string"), F.lit("\u0000")) for k in keys]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("double") / F.lit(float(2 ** 60))


def split_label(key: str | Sequence[str], seed: int, cuts=TRAIN_VALIDATE_TEST) -> Column:
    """Split name from cumulative cut points, e.g. 20% test, 24% validate, 56% train."""
    u = hash_unit(key, seed)
    expr = None
    for name, upper in cuts:
        cond = u < F.lit(upper)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def _bucket_counts(ranked: DataFrame, bits: int) -> list[tuple[int, int]]:
    """Rows per value of the first ``bits`` of the hash, in order."""
    bucket = F.shiftright("at.hash", 64 - bits)
    return sorted(tuple(r) for r in ranked.groupBy(bucket.alias("b")).agg(F.count(F.lit(1)).alias("n")).collect())


def _nth(ranked: DataFrame, counts: list[tuple[int, int]], n: int):
    """The ``n``-th smallest ``at`` (``hash, key``), given the counts of the first buckets."""
    bits = BUCKET_BITS
    while True:
        for bucket, rows in counts:
            if n <= rows:
                break
            n -= rows
        ranked = ranked.where(F.shiftright("at.hash", 64 - bits) == bucket)
        if rows <= SORTED_ROWS or bits + BUCKET_BITS > 64:
            return ranked.orderBy("at").limit(n).agg(F.max("at").alias("at")).first()["at"]
        bits += BUCKET_BITS
        counts = _bucket_counts(ranked, bits)


def exact_split(df: DataFrame, key: str, seed: int, sizes: Callable[[int], dict[str, int]], name: str = "split") -> DataFrame:
    """Label rows so that each split has exactly the size that ``sizes`` gives it for the number of rows.

    ``sizes`` returns the splits in order; they must add up to that number.  Rows are
    ordered by a seeded hash of ``key``, which is unique, and split where a size
    is reached.  To find these rows, hashes are counted in buckets, and the bucket that a cut falls
    into is counted more finely until it is small enough to sort.  So the table itself is neither shuffled nor joined.
    """
    rank = F.struct(F.xxhash64(F.lit(seed), qcol(key)).alias("hash"), qcol(key).alias("key"))
    ranked = df.select(rank.alias("at"))
    counts = _bucket_counts(ranked, BUCKET_BITS)
    *first, (last, _) = sizes(sum(n for _, n in counts)).items()
    label, upto = F.when(F.lit(False), F.lit("")), 0
    for split, size in first:
        upto += size
        if upto:
            at = _nth(ranked, counts, upto)
            cut = F.struct(F.lit(at["hash"]).alias("hash"), F.lit(at["key"]).cast(df.schema[key].dataType).alias("key"))
            label = label.when(rank <= cut, F.lit(split))
    return df.withColumn(name, label.otherwise(F.lit(last)))


def hash_unit_sql(key: str, seed: int) -> str:
    """The same number in SQL (DuckDB and Spark), for reference queries."""
    return (
        f"CAST(('0x' || substr(md5('{seed}:' || CAST({key} AS VARCHAR)), 1, 15))::UBIGINT AS DOUBLE)"
        f" / {float(2 ** 60)!r}"
    )
