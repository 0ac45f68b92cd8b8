"""Removal of long byte strings that occur more than once in a corpus.

Two equal strings of ``LENGTH`` bytes share their anchor, the sub-string of
``ANCHOR`` bytes with the lowest hash.  Neighbouring strings with one anchor
form a segment of a text, and only segments with the same anchor can hold equal
strings.  Segments that are equal as a whole are settled by counting.  The
others are aligned at their anchors and sorted column by column: each round
puts one more symbol in front of every segment's suffix, which updates the
order of the suffixes (the collection's positional Burrows-Wheeler transform)
and the lengths of the prefixes that neighbours have in common.  A common
prefix of ``LENGTH`` or more is a repeated string.  Between the steps the
segments lie in shuffle files that each task reads in sequence.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.cells import grouped, whole_groups
from tabprep.llm.common import durable, read

LENGTH = 200
ANCHOR = 48
#: Bytes that are hashed at a time.
PART = 1 << 20
#: Anchors with more different segments than this are settled string by string.
MANY = 50_000

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
SYMBOLS = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def segments(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Segments of some texts that lie one after the other in ``data``.

    ``ends`` has the texts' ends.  Returns for each segment its first byte, the
    number of strings it holds, the place of its anchor, the anchor's hash and
    a hash of the whole segment.
    """
    n, span = len(data), LENGTH - ANCHOR + 1
    if n < LENGTH:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    power = np.full(n + 1, BASE, np.uint64)
    back = np.full(n + 1, INVERSE, np.uint64)
    power[0] = back[0] = 1
    power, back = np.multiply.accumulate(power), np.multiply.accumulate(back)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(SYMBOLS[data] * power[:-1], dtype=np.uint64)])
    low = _mix((total[ANCHOR:] - total[:-ANCHOR]) * back[: n + 1 - ANCHOR])
    hashes, at, width = low, np.arange(len(low), dtype=np.int32), 1
    while width < span:
        step = min(width, span - width)
        right = low[step:] < low[:-step]
        low, at = np.where(right, low[step:], low[:-step]), np.where(right, at[step:], at[:-step])
        width += step
    start = np.arange(n - LENGTH + 1)
    inside = np.repeat(ends, np.diff(ends, prepend=0))[: len(start)] - start >= LENGTH
    first = inside & np.concatenate([[True], (at[1:] != at[:-1]) | ~inside[:-1]])
    first = np.flatnonzero(first)
    last = np.flatnonzero(inside & np.concatenate([(at[1:] != at[:-1]) | ~inside[1:], [True]]))
    end = last + LENGTH
    whole = _mix((total[end] - total[first]) * back[first]) ^ _mix((at[first] - first).astype(np.uint64) * BASE + (end - first).astype(np.uint64))
    return first, last - first + 1, at[first], hashes[at[first]].view(np.int64), whole.view(np.int64)


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a column of texts, and where each text begins, with the end."""
    texts = texts.fill_null("") if texts.null_count else texts
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def _segment_rows(batches):
    for b in batches:
        data, begin = _bytes(b["text"])
        marks, i = b["mark"].to_numpy().astype(np.int64), 0
        while i < len(marks):
            j = max(i + 1, int(np.searchsorted(begin, begin[i] + PART, "right")) - 1)
            first, strings, at, anchor, whole = segments(data[begin[i] : begin[j]], begin[i + 1 : j + 1] - begin[i])
            text = i + np.searchsorted(begin[i + 1 : j + 1] - begin[i], first, "right")
            start = first - (begin[text] - begin[i])
            place = (start << 32) | (strings << 24) | ((at - first) << 16) | marks[text]
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor), pa.array(whole), b["doc_id"].take(pa.array(text)), pa.array(place)],
                ["anchor", "whole", "doc_id", "place"],
            )
            i = j


def _range_minimum(x: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The minimum of ``x[a..b]`` for each pair, both ends included."""
    level = np.frexp(b - a + 1)[1] - 1
    out, table, width = np.empty(len(a), x.dtype), x, 1
    for k in range(int(level.max(initial=0)) + 1):
        on = level == k
        out[on] = np.minimum(table[a[on]], table[b[on] - width + 1])
        table = np.minimum(table[:-width], table[width:]) if len(table) > width else table
        width *= 2
    return out


def repeated_strings(texts: list[bytes], at: np.ndarray) -> list[np.ndarray]:
    """For segments aligned at their anchors ``at``, the starts of strings that another one holds too."""
    left, size = int(at.max()), np.array([len(t) for t in texts])
    columns = np.zeros((left + int((size - at).max()), len(texts)), np.uint16)
    row = np.repeat(np.arange(len(texts)), size)
    place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    columns[place + (left - at)[row], row] = np.frombuffer(b"".join(texts), np.uint8).astype(np.uint16) + 1

    order, common = np.arange(len(texts)), np.zeros(len(texts), np.int32)
    found: list[tuple[np.ndarray, int]] = []
    for c in range(len(columns) - 1, -1, -1):
        # One more symbol before each suffix; common[i] is what i shares with the one above.
        symbol = columns[c, order]
        sort = np.argsort(symbol, kind="stable")
        a, b = sort[:-1], sort[1:]
        same = np.flatnonzero((symbol[a] == symbol[b]) & (symbol[a] > 0))
        new = np.zeros_like(common)
        new[same + 1] = 1 + _range_minimum(common, a[same] + 1, b[same])
        order, common = order[sort], new
        hit = np.flatnonzero(common >= LENGTH)
        if len(hit):
            found.append((np.unique(order[np.concatenate([hit, hit - 1])]), c))
    out: list[list[int]] = [[] for _ in texts]
    for rows, c in reversed(found):
        for r in rows:
            out[r].append(c - left + int(at[r]))
    return [np.array(x, np.int64) for x in out]


def _compare(batches):
    """Covered ranges of bytes of segments whose anchor others have too."""
    for table, _ in whole_groups(batches, "anchor", "whole"):
        starts = repeated_strings(table["text"].to_pylist(), table["at"].to_numpy())
        text = np.repeat(np.arange(len(starts)), [len(s) for s in starts])
        if len(text):
            begin = table["start"].to_numpy()[text] + np.concatenate(starts)
            run = np.concatenate([[True], (text[1:] != text[:-1]) | (begin[1:] != begin[:-1] + 1)])
            last = np.append(np.flatnonzero(run)[1:], len(run)) - 1
            yield pa.RecordBatch.from_arrays(
                [table["doc_id"].combine_chunks().take(pa.array(text[run])), pa.array(table["mark"].to_numpy()[text[run]]),
                 pa.array(begin[run]), pa.array(begin[last] + LENGTH)],
                ["doc_id", "mark", "begin", "end"],
            )


def _without(batches):
    """What is left of each text once its repeated ranges are gone."""
    for b in batches:
        data, begin = _bytes(b["text"])
        rows = []
        for i, ranges in enumerate(b["ranges"].to_pylist()):
            x = data[begin[i] : begin[i + 1]]
            gone = np.zeros(len(x) + 1, np.int32)
            for r in ranges or ():
                gone[r["begin"]] += 1
                gone[r["end"]] -= 1
            covered = np.cumsum(gone[:-1]) > 0
            runs = int(np.count_nonzero(np.diff(covered.astype(np.int8), prepend=0) == 1))
            rows.append((len(x), int(covered.sum()), runs, x[~covered].tobytes()))
        size, removed, runs, kept = zip(*rows, strict=True) if rows else ((), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [b["doc_id"], pa.array(size, pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
        )


# A segment's place in one number: first byte, strings, anchor, and the mark of its text.
def _place() -> dict[str, Column]:
    return {
        "start": F.shiftright("place", 32).cast("int"),
        "strings": F.shiftright("place", 24).bitwiseAND(255).cast("int"),
        "at": F.shiftright("place", 16).bitwiseAND(255).cast("int"),
        "mark": F.col("place").bitwiseAND(65535).cast("int"),
    }


def _of_text(texts: DataFrame, other: DataFrame, how: str) -> DataFrame:
    """``texts`` joined with what is known of them.  All such joins deal out the
    same columns by the same key, so Spark shuffles the texts once."""
    same = F.col("l.doc_id").eqNullSafe(F.col("r.doc_id")) & (F.col("l.mark") == F.col("r.mark"))
    return texts.alias("l").join(other.alias("r"), same, how)


def repeated_ranges(texts: DataFrame) -> DataFrame:
    """Ranges of bytes that lie in a string of ``LENGTH`` bytes which also starts anywhere else.

    ``texts`` has ``doc_id, mark, text``; the mark tells texts with one
    ``doc_id`` apart.  Returns ``doc_id, mark, begin, end``.
    """
    kind = texts.schema["doc_id"].dataType.simpleString()
    rows = texts.mapInArrow(_segment_rows, f"anchor long, whole long, doc_id {kind}, place long")
    shared = rows.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    rows = durable(rows.join(shared, "anchor"))
    kinds = durable(
        rows.groupBy("anchor", "whole").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "place")).alias("one"))
    )
    copies = rows.join(kinds.where("n > 1").select("anchor", "whole"), ["anchor", "whole"]).withColumns(_place())
    end = F.col("start") + F.col("strings") + LENGTH - 1
    copies = copies.select("doc_id", "mark", F.col("start").cast("long").alias("begin"), end.cast("long").alias("end"))

    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).where("kinds > 1 and least = 1")
    wanted = kinds.join(mixed, "anchor").select("anchor", "whole", "kinds", "one.*").withColumns(_place())
    wanted = wanted.groupBy("doc_id", "mark").agg(
        F.collect_list(F.struct("anchor", "whole", "kinds", "start", "strings", "at")).alias("wanted")
    )
    piece = F.substring(F.col("text").cast("binary"), F.col("start") + 1, F.col("strings") + LENGTH - 1)
    found = (
        _of_text(texts, wanted, "inner")
        .select("l.doc_id", "l.mark", "text", F.explode("wanted").alias("w"))
        .select("doc_id", "mark", "text", "w.*")
        .withColumn("text", piece)
    )
    compared = grouped(found.where(F.col("kinds") <= MANY), "anchor", "whole").mapInArrow(
        _compare, f"doc_id {kind}, mark int, begin long, end long"
    )
    # An anchor within a passage that very many texts share: its strings are grouped one by one.
    each = found.where(F.col("kinds") > MANY).dropDuplicates(["anchor", "whole"]).select(
        "doc_id", "mark", "start", "text", F.explode(F.sequence(F.lit(0), F.col("strings") - 1)).alias("i")
    ).select(
        "doc_id", "mark", (F.col("start") + F.col("i")).cast("long").alias("begin"),
        F.substring("text", F.col("i") + 1, F.lit(LENGTH)).alias("string"),
    )
    again = each.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    single = each.join(again, "string").select("doc_id", "mark", "begin", (F.col("begin") + LENGTH).alias("end"))
    return copies.union(compared).union(single)


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """Texts of ``docs`` (``doc_id, text``) without bytes that lie in a repeated string.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept``, one row per row:
    length, bytes removed, runs removed and the remaining bytes of the text in
    UTF-8.  Every occurrence goes, the first one too.  A null text is empty.
    Repeated rows are copies of each other.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", text.alias("text"), F.xxhash64(text).bitwiseAND(65535).cast("int").alias("mark"))
    ranges = repeated_ranges(texts).groupBy("doc_id", "mark").agg(F.collect_list(F.struct("begin", "end")).alias("ranges"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return _of_text(texts, ranges, "left").select("l.doc_id", "text", "ranges").mapInArrow(
        _without, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def documents_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is removed from each document, and a digest of the rest."""
    return drop_repeated_passages(read(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
