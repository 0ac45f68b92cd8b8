"""Removal of passages of several lines that occur in more than one place.

A text is seen as lines with the blank ones behind them.  A rolling hash over the lines' hashes cuts it into
chunks.  A cut depends on the two lines beside it alone, so a passage is cut alike wherever it stands, and its chunks are
found again by their hashes.  That settles most of a long passage.  Its ends share a chunk with what stands around them,
and so do short passages; these are followed pair by pair of neighbouring lines.  Lines go only
after their bytes have been compared, and the first place of every line stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.common import WORD, durable, let, read

CHUNKS = "array<struct<text:string,line:string,lines:int>>"
#: Lines between two cuts on average, a power of two.
MEAN_LINES = 4


def line_chunks(text: Column) -> Column:
    """The chunks of a text in order, as an array of ``text, line, lines``.

    A chunk is a line with a word (``line``) and the blank lines behind it; blank
    lines at the start of a text form one of their own.  Joined by newlines the
    chunks give the text back.  Null gives an empty array.
    """

    def chunks(x):
        full = F.filter(F.sequence(F.lit(0), F.size(x) - 1), lambda i: (i == 0) | F.regexp_like(F.get(x, i), F.lit(WORD)))

        def chunk(starts):
            size = lambda a, i: F.coalesce(F.get(starts, i + 1), F.size(x)) - a
            return F.transform(starts, lambda a, i: F.struct(
                F.array_join(F.slice(x, a + 1, size(a, i)), "\n").alias("text"), F.get(x, a).alias("line"), size(a, i).alias("lines")
            ))

        return let(full, chunk)

    found = let(F.split(F.coalesce(text, F.lit("")), "\n", -1), chunks)
    return F.when(text.isNotNull(), found).otherwise(F.array().cast(CHUNKS))


def content_defined_spans(chunks: Column) -> Column:
    """Spans of two lines or more between cuts: a cut stands where the hash of two neighbours' hashes ends in zeros."""

    def spans(hashes):
        cut = lambda i: (i == 0) | (F.xxhash64(F.get(hashes, i - 1), F.get(hashes, i)).bitwiseAND(MEAN_LINES - 1) == 0)
        starts = F.filter(F.sequence(F.lit(0), F.size(hashes) - 1), cut)
        return let(starts, lambda s: F.transform(s, lambda at, i: F.struct(
            at.alias("place"), (F.coalesce(F.get(s, i + 1), F.size(hashes)) - at).alias("size"))))

    found = let(F.transform(chunks, lambda c: F.xxhash64(c["line"])), spans)
    return F.filter(found, lambda s: s["size"] > 1)


def neighbours(chunks: Column, settled: Column) -> Column:
    """Spans of two neighbouring lines, without those inside a ``settled`` span."""
    inside = lambda i: F.exists(settled, lambda s: (s["place"] <= i) & (i + 1 < s["place"] + s["size"]))
    every = F.when(F.size(chunks) > 1, F.sequence(F.lit(0), F.size(chunks) - 2)).otherwise(F.array().cast("array<int>"))
    open_ones = F.when(settled.isNull(), every).otherwise(F.filter(every, lambda i: ~inside(i)))
    return F.transform(open_ones, lambda i: F.struct(i.alias("place"), F.lit(2).alias("size")))


def _bytes(chunks: Column, span: Column) -> Column:
    """The text of a span, without the blank lines behind its last line."""
    before = F.transform(F.slice(chunks, span["place"] + 1, span["size"] - 1), lambda c: c["text"])
    return F.concat(F.array_join(before, "\n"), F.lit("\n"), F.get(chunks, span["place"] + span["size"] - 1)["line"])


def _repeated(docs: DataFrame, spans) -> DataFrame:
    """Spans of ``docs`` (``doc_id, text, settled``) that have the hash of an earlier one, with that one's text.

    ``spans`` takes the chunks and ``settled``.  Returns ``doc_id, places``: an array of ``place, size, text``.  Earlier means a lower ``doc_id`` (null first) or an earlier place in the
    text that doesn't overlap.  Spans that begin with a blank line are left out.
    """

    def keys(chunks):
        full = F.filter(spans(chunks, F.col("settled")), lambda s: F.regexp_like(F.get(chunks, s["place"])["line"], F.lit(WORD)))
        return F.transform(full, lambda s: F.struct(F.xxhash64(_bytes(chunks, s)).alias("hash"), s["place"].alias("place"), s["size"].alias("size")))

    hashed = docs.select("doc_id", F.explode(let(line_chunks(F.col("text")), keys)).alias("s"))
    hashed = durable(hashed.select("s.hash", F.struct("doc_id", "s.place", "s.size").alias("at")))
    first = hashed.groupBy("hash").agg(F.min("at").alias("first"), F.max("at").alias("last")).where("first < last")
    first = durable(first.select("hash", "first"))

    wanted = first.groupBy(F.col("first.doc_id").alias("doc_id")).agg(
        F.collect_list(F.struct("hash", "first.place", "first.size")).alias("wanted")
    )
    texts = (
        docs.select("doc_id", "text")
        .alias("l")
        .join(wanted.alias("r"), F.col("l.doc_id").eqNullSafe(F.col("r.doc_id")))
        .select("wanted", line_chunks(F.col("text")).alias("chunks"))
        .select(F.explode(F.transform("wanted", lambda w: F.struct(
            w["hash"].alias("hash"), _bytes(F.col("chunks"), w).alias("text")))).alias("x"))
        .select("x.*")
        .where(F.xxhash64("text") == F.col("hash"))
        .dropDuplicates(["hash"])
    )
    overlaps = F.col("at.doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("at.place") < F.col("first.place") + F.col("first.size"))
    later = hashed.join(first, "hash").where((F.col("at") > F.col("first")) & ~overlaps).select("hash", "at").distinct()
    return later.join(texts, "hash").groupBy(F.col("at.doc_id").alias("doc_id")).agg(
        F.collect_list(F.struct("at.place", "at.size", "text")).alias("places")
    )


def _beside(docs: DataFrame, found: DataFrame, *columns) -> DataFrame:
    return docs.alias("l").join(found.alias("r"), F.col("l.doc_id").eqNullSafe(F.col("r.doc_id")), "left").select("l.*", *columns)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Spans of lines that an earlier place may hold as well: ``doc_id, places`` as an array of ``place, size, text``."""
    texts = docs.select("doc_id", "text")
    chunks = durable(_repeated(texts.withColumn("settled", F.lit(None)), lambda c, _: content_defined_spans(c)))
    settled = F.transform("r.places", lambda p: F.struct(p["place"].alias("place"), p["size"].alias("size")))
    ends = _repeated(_beside(texts, chunks, settled.alias("settled")), neighbours)
    return chunks.unionByName(ends).groupBy("doc_id").agg(F.flatten(F.collect_list("places")).alias("places"))


def drop_repeated_chunks(docs: DataFrame, count: str = "n_removed") -> DataFrame:
    """``docs`` with ``text`` freed of passages found earlier, and their number of lines as ``count``.

    Lines go only if their bytes and those of a neighbour equal an earlier place.
    A line that is repeated without its neighbours stays.  A text of which
    nothing is left is empty; a null text stays null.  Rows that share a
    ``doc_id`` count as one document: they aren't compared place by place with each other.
    A column that is called as ``count`` says is replaced.
    """

    def split(chunks):
        same = F.filter("_places", lambda p: p["text"] == _bytes(chunks, p))
        gone = F.array_distinct(F.flatten(F.transform(same, lambda p: F.sequence(p["place"], p["place"] + p["size"] - 1))))
        kept = lambda g: F.array_except(F.sequence(F.lit(0), F.size(chunks) - 1), g)
        return let(gone, lambda g: F.struct(
            F.array_join(F.transform(kept(g), lambda i: F.get(chunks, i)["text"]), "\n").alias("text"),
            F.aggregate(g, F.lit(0), lambda n, i: n + F.get(chunks, i)["lines"]).alias("lines"),
        ))

    marked = _beside(docs, repeated_spans(docs), F.col("r.places").alias("_places"))
    cleaned = F.when(F.col("_places").isNotNull() & F.col("text").isNotNull(), let(line_chunks(F.col("text")), split))
    return marked.withColumn("_cleaned", cleaned).select(
        *[F.coalesce("_cleaned.text", "text").alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns if c != count],
        F.coalesce("_cleaned.lines", F.lit(0)).cast("long").alias(count),
    )


def documents_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without repeated passages of lines: ``doc_id, text, n_removed``."""
    return drop_repeated_chunks(read(spark, data_dir, "documents").select("doc_id", "text"))


def without_repeated_chunks(docs: DataFrame) -> DataFrame:
    """``docs`` freed of passages found earlier.  Texts of which nothing is left go;
    ``n_chars``, where there is such a column, follows the new text."""
    gone = F.col("_lines_removed")
    cleaned = drop_repeated_chunks(docs, "_lines_removed").where((gone == 0) | F.regexp_like("text", F.lit(WORD)))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(gone > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return cleaned.select(*[f"`{c}`" for c in docs.columns])
