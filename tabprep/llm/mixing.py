"""Mix sources to target weights, measured in words.

Documents get a random but reproducible place within their source.  A running
sum of sizes along that order is cut at the source's budget, so the mix is a
uniform sample of whole documents; a source whose budget is larger than its
size is gone through again (an epoch).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabprep.llm.common import n_words, read

#: Documents that one slice of a source holds on average.
SLICE_ROWS = 4096


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, max_epochs: float = 2.0
) -> DataFrame:
    """Budget of each source from its total size: ``source, source_size, target``.

    ``sizes`` has ``source, source_size``, one row per source.  Sources in
    code-point order, null last, take the ``weights`` in turn and split
    ``share`` times the total size by weight.  No target exceeds
    ``max_epochs`` times the source's size; what is cut off goes to the others
    by weight, until none is above.

    A source is full when its ratio of capacity to weight is at most the final
    level, so one running sum over the sources ordered by that ratio finds the
    level without iteration.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    by_ratio = Window.orderBy("ratio", "place")
    everything = Window.partitionBy()
    w = F.array(*[F.lit(float(x)) for x in weights])
    ranked = (
        sizes.withColumn("place", F.row_number().over(order) - 1)
        .withColumn("weight", F.get(w, (F.col("place") % len(weights)).cast("int")))
        .withColumn("cap", max_epochs * F.col("source_size"))
        .withColumn("ratio", F.col("cap") / F.col("weight"))
        .withColumn("budget", share * F.sum("source_size").over(everything))
    )
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_ratio.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("budget") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    open_at = F.when(F.col("level") <= F.col("ratio"), F.struct("ratio", "place", "level"))
    found = ranked.withColumn("level", level).withColumn("level", F.min(open_at).over(everything)["level"])
    target = F.least(F.col("cap"), F.coalesce(F.col("level") * F.col("weight"), F.col("cap")))
    return found.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 42,
) -> DataFrame:
    """How many words of each document the mix takes.

    Returns ``doc_id, source, size, source_size, target, taken``, one row per
    row of ``docs`` (``doc_id, source, text``).  ``taken`` counts repeats: a
    document before the cut is taken once more than one behind it, and the one
    at the cut in part, so that each source's total is its target rounded
    down.  Null texts have size 0; a null source is a source of its own.
    Repeated rows are placed next to each other by their text.  Every run gives the same result.

    The running sum has two levels, totals of slices of the random order and
    documents within a slice, so no task sees a whole source.
    """
    slices = max(1, docs.count() // SLICE_ROWS)
    key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "source"), 1)
    sized = docs.select(
        "doc_id", "source", n_words(F.col("text")).alias("size"), F.xxhash64("text").alias("tie"), key.alias("key")
    ).withColumn("slice", F.floor(F.col("key") / F.lit(2.0**63) * slices))
    totals = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    targets = source_targets(
        totals.groupBy("source").agg(F.sum("slice_size").alias("source_size")), weights, share, max_epochs
    )
    in_source = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.withColumn("start", F.coalesce(F.sum("slice_size").over(in_source), F.lit(0)))
    same = F.col("l.source").eqNullSafe(F.col("r.source"))
    starts = starts.alias("l").join(targets.alias("r"), same).select(
        "l.source", "slice", "start", "source_size", "target"
    )
    in_slice = (
        Window.partitionBy("source", "slice")
        .orderBy("key", "doc_id", "tie")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    summed = (
        sized.withColumn("upto", F.sum("size").over(in_slice))
        .alias("l")
        .join(starts.alias("r"), same & (F.col("l.slice") == F.col("r.slice")))
        .select(
            "l.doc_id", "l.source", "size", "source_size", "target",
            (F.col("start") + F.col("upto") - F.col("size")).alias("before"),
        )
    )
    whole = F.floor(F.col("target"))
    epochs = F.when(F.col("source_size") > 0, F.floor(whole / F.col("source_size"))).otherwise(F.lit(0))
    left = whole - epochs * F.col("source_size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), left - F.col("before")))
    return summed.select(
        "doc_id", "source", "size", "source_size", "target", (epochs * F.col("size") + part).cast("long").alias("taken")
    )


def documents_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents: ``doc_id, size, source_size, target, taken``."""
    return mix_sources(read(spark, data_dir, "documents")).drop("source")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them.

    The document at a source's cut is kept whole, and so are documents without
    words, which cost nothing.  Several rows of one ``doc_id`` are taken by the
    largest number that any of them gets.
    """
    copies = (
        mix_sources(docs, **options)
        .withColumn("copies", F.when(F.col("size") == 0, 1).otherwise(F.ceil(F.col("taken") / F.col("size"))))
        .groupBy("doc_id")
        .agg(F.max("copies").cast("int").alias("copies"))
    )
    joined = docs.alias("l").join(copies.alias("r"), F.col("l.doc_id").eqNullSafe(F.col("r.doc_id")))
    return joined.select(F.explode(F.array_repeat(F.struct("l.*"), F.col("r.copies"))).alias("row")).select("row.*")
