"""Hash trees over the documents of a corpus, with a proof for each document.

Documents are the leaves of one tree per group, here the language, and the roots of these trees
the leaves of one more.  Every run of eight nodes is hashed into one.

A leaf's place in its tree, written in base eight, names its run on every
level.  Blocks of 512 leaves are nested into one row each by grouping away a digit at a time.
The nodes above the blocks are blocks again.  On the way down, each block hands the
hashes beside its children to them, so a document gets its proof where its block is opened.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabprep.llm.common import read, stored
from tabprep.operators.relational import broadcast_if_bounded

FANOUT = 8
LEVELS = 3
BLOCK = FANOUT**LEVELS
#: Leaves that are put in order together.
PART_ROWS = 50_000
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PROOF = "array<struct<left:string,right:string>>"


def record_hash(*fields: Column) -> Column:
    """Hash of a record: each field as its length in bytes, a colon and its value, or ``-`` for null."""

    def written(field: Column) -> Column:
        value = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(written, fields)), 256)


def proof_root(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to with the hashes of its ``proof``."""
    return F.aggregate(proof, leaf, lambda node, p: F.sha2(F.concat(p["left"], node, p["right"]), 256))


def _placed(leaves: DataFrame) -> DataFrame:
    """``leaves`` (``tree, key, node, about``) with ``place``, from 0 by ``key`` within the tree, and the tree's ``size``.

    The order is cut into parts, so no task sees a whole tree.
    """
    parts = 1 + leaves.count() // PART_ROWS
    spread = leaves.repartitionByRange(parts, "tree", "key", "node").withColumn("part", F.spark_partition_id())
    spread = stored(spread)
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = spread.groupBy("tree", "part").agg(F.count("*").alias("rows"))
    starts = counts.select(
        "tree", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"),
        F.sum("rows").over(Window.partitionBy("tree")).alias("size"),
    )
    in_part = F.row_number().over(Window.partitionBy("tree", "part").orderBy("key", "node")) - 1
    same = F.col("l.tree").eqNullSafe(F.col("r.tree")) & (F.col("l.part") == F.col("r.part"))
    return spread.withColumn("place", in_part).alias("l").join(broadcast_if_bounded(starts).alias("r"), same).select(
        "l.tree", (F.col("start") + F.col("place")).alias("place"), "size", "node", "about"
    )


def _nested(nodes: DataFrame) -> DataFrame:
    """Blocks of ``nodes`` (``tree, place, size, node, about``): ``tree, place, size, node, children``.

    ``node`` is the hash of the block; a tree with one node left keeps that.
    """
    digits = [f"digit{k}" for k in range(LEVELS)]
    place = {d: F.floor(F.col("place") / FANOUT**k) % FANOUT for k, d in enumerate(digits)}
    level = nodes.withColumns(place).withColumn("place", F.floor(F.col("place") / BLOCK)).repartition("tree", "place")
    content = "about"
    for k, digit in enumerate(digits):
        run = F.array_sort(F.collect_list(F.struct(digit, "node", F.col(content).alias("content"))))
        level = level.groupBy("tree", "place", "size", *digits[k + 1 :]).agg(run.alias("children"))
        joined = F.sha2(F.array_join("children.node", ""), 256)
        level = level.withColumn("node", F.when(F.col("size") > FANOUT**k, joined).otherwise(F.get("children.node", F.lit(0))))
        content = "children"
    return level


def _opened(blocks: DataFrame, above: list[str]) -> DataFrame:
    """The nodes that ``blocks`` were made of, with ``proof`` and the columns ``above`` of their block.

    ``blocks`` has ``tree, size`` (of the nodes), ``children, proof`` and those columns.
    """
    level = blocks
    for k in reversed(range(LEVELS)):

        def beside(child, i):
            hashes = lambda start, n: F.array_join(F.slice("children.node", start, n), "")
            step = F.struct(hashes(F.lit(1), i).alias("left"), hashes(i + 2, F.lit(FANOUT)).alias("right"))
            grown = F.when(F.col("size") > FANOUT**k, F.concat(F.array(step), "proof")).otherwise(F.col("proof"))
            return F.struct(child["node"].alias("node"), child["content"].alias("children"), grown.alias("proof"))

        level = level.select("tree", "size", *above, F.explode(F.transform("children", beside)).alias("c"))
        level = level.select("tree", "size", *above, "c.*")
    return level.withColumnRenamed("children", "about")


def _proved(leaves: DataFrame, roots) -> DataFrame:
    """Proofs of ``leaves`` (``tree, key, node, about``): ``node, about, proof`` and the columns that ``roots`` adds.

    ``roots`` is given the finished trees (``tree, node``) and returns them with the ``proof``
    from there on, and with further columns for all leaves of a tree.
    """
    levels, nodes = [], _placed(leaves)
    while True:
        blocks = stored(_nested(nodes))
        levels.append(blocks)
        if blocks.where(F.col("size") > BLOCK).isEmpty():
            break
        nodes = blocks.select("tree", "place", F.ceil(F.col("size") / BLOCK).alias("size"), "node", F.col("place").alias("about"))
    top = roots(blocks.select("tree", "node"))
    above = [c for c in top.columns if c not in ("tree", "node", "proof")]
    found = top.withColumn("about", F.lit(0).cast("long"))
    for blocks in reversed(levels):
        same = F.col("l.tree").eqNullSafe(F.col("r.tree")) & (F.col("l.place") == F.col("r.about"))
        joined = blocks.alias("l").join(found.alias("r"), same)
        found = _opened(joined.select("l.tree", "l.size", "children", "proof", *above), above)
    return found.drop("tree", "size")


def manifest(leaves: DataFrame) -> DataFrame:
    """Proofs of ``leaves`` (``group, key, leaf, about``): the same with ``subroot, root, proof``.

    Leaves stand in their group's tree by ``key`` (then by hash), and the groups' roots in the last tree by
    ``group``, null first.  ``proof`` holds, from the leaf upwards, the hashes ``left`` and ``right`` of the
    node in its run, joined; ``proof_root`` leads from a leaf to the root with it.  A group or table with a
    single node needs no further hash.  Repeated rows are leaves of their own.  An empty table gives no rows.
    """

    def over_groups(trees: DataFrame) -> DataFrame:
        whole = trees.select(F.lit(0).alias("tree"), F.col("tree").alias("key"), "node", F.col("tree").alias("about"))
        last = lambda t: t.select("tree", "node", F.col("node").alias("root"), F.array().cast(PROOF).alias("proof"))
        proved = _proved(whole, last)
        return proved.select(F.col("about").alias("tree"), "node", F.col("node").alias("subroot"), "root", "proof")

    nodes = leaves.select(F.col("group").alias("tree"), "key", F.col("leaf").alias("node"), F.struct("group", "key", "about").alias("about"))
    return _proved(nodes, over_groups).select("about.*", F.col("node").alias("leaf"), "subroot", "root", "proof")


def documents_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashes and proof of every document, and a trial: the text of a third of them
    is lower-cased, which their proof has to notice.

    Returns ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``.
    """
    docs = read(spark, data_dir, "documents").select(*FIELDS)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    text = F.when(changed, F.translate("text", capitals, capitals.lower())).otherwise(F.col("text"))
    leaves = docs.select(
        F.col("lang").alias("group"), F.col("doc_id").alias("key"), record_hash(*map(F.col, FIELDS)).alias("leaf"),
        F.when(changed, record_hash(*[text if f == "text" else F.col(f) for f in FIELDS])).alias("about"),
    )
    found = manifest(stored(leaves)).withColumn("folded_root", proof_root(F.coalesce("about", "leaf"), F.col("proof")))
    beside = F.array_join(F.transform("proof", lambda p: F.concat(p["left"], p["right"])), "")
    return found.select(
        F.col("key").alias("doc_id"), "leaf", "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
