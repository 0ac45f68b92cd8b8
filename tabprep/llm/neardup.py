"""Join of near-duplicate texts by the Jaccard similarity of their word n-grams.

Each text gets a signature of min-hashes.  Pairs that agree on a band of them
are candidates.  A candidate's min-hashes are compared a few at a time; after
each step the posterior probability that its similarity reaches the threshold
follows from the agreements so far, and the pair is dropped once that is
negligible.  The n-grams of the remaining pairs are compared exactly.
"""

from __future__ import annotations

import hashlib
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.cells import grouped, into_cells, lowest_reached, pairs, parts, whole_groups
from tabprep.llm.common import durable, read, words
from tabprep.llm.components import connected_components

N = 5
SIMILARITY = 0.8
BANDS, ROWS = 24, 4
#: Min-hashes looked at before each decision, and the probability below which a pair is dropped.
STEP = 16
TOLERANCE = 1e-6
BLOCK = 1024


def word_hashes(text: Column) -> Column:
    return F.transform(words(text), lambda w: F.xxhash64(w))


def ngrams(hashes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of all texts of a batch, from the words' hashes.

    ``starts`` has the place of each text's first word, and the end.  Returns
    the n-grams and their starts.  A text of fewer than ``N`` words has one
    n-gram, all of it; a text without words has none.
    """
    h = hashes.view(np.uint64)
    size = np.diff(starts)
    number = np.where(size > 0, np.maximum(size - N + 1, 1), 0)
    first = np.concatenate([[0], np.cumsum(number)])
    at = np.repeat(starts[:-1] - first[:-1], number) + np.arange(first[-1])
    length = np.repeat(np.minimum(size, N), number)
    out = length.astype(np.uint64)
    for k in range(N):
        word = h[np.minimum(at + k, len(h) - 1)] if len(h) else h
        mixed = (out ^ word) * np.uint64(0x9E3779B97F4A7C15)
        out = np.where(k < length, mixed ^ (mixed >> np.uint64(29)), out)
    return out, first


def signatures(grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sixteen bits of each min-hash, packed into one number per band; a row per text."""
    filled = np.flatnonzero(np.diff(starts))
    x = (grams >> np.uint64(32)).astype(np.uint32)
    seeds = np.random.default_rng(1).integers(1, 2**32, (BANDS * ROWS, 2), dtype=np.uint32) | np.uint32(1)
    out = np.zeros((len(starts) - 1, BANDS * ROWS), np.uint16)
    for k, (a, b) in enumerate(seeds if len(filled) else ()):
        y = x * a
        y ^= y >> np.uint32(15)
        y *= b
        low = np.minimum.reduceat(y, starts[filled])
        out[filled, k] = (low * np.uint32(0x85EBCA6B)) >> np.uint32(16)
    return out.view(np.int64)


def least_agreement(checked: int) -> int:
    """The fewest agreements of ``checked`` min-hashes at which a similarity of
    ``SIMILARITY`` or more isn't yet ruled out, given no prior knowledge of it."""
    reach, n = 0.0, checked + 1
    for m in range(checked + 1):
        reach += comb(n, m) * SIMILARITY**m * (1 - SIMILARITY) ** (n - m)
        if reach >= TOLERANCE:
            return m
    return checked


def candidates(bands: np.ndarray, i: np.ndarray, j: np.ndarray, band: np.ndarray) -> np.ndarray:
    """Which of the pairs ``i, j`` of texts are candidates of ``band``: those whose
    first common band it is and whose min-hashes agree often enough."""
    live = np.flatnonzero(((bands[i] == bands[j]).argmax(axis=1)) == band)
    parts = bands.view(np.uint16)
    agree = np.zeros(len(live), int)
    for k in range(0, BANDS * ROWS, STEP):
        agree += (parts[i[live], k : k + STEP] == parts[j[live], k : k + STEP]).sum(axis=1)
        on = agree >= least_agreement(k + STEP)
        live, agree = live[on], agree[on]
    return live


def overlaps(grams: list[np.ndarray], i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Number of common n-grams of each pair; ``grams`` are sorted and without repeats."""
    rows = np.unique(np.concatenate([i, j]))
    if len(i) < 8 * len(rows):
        return np.array([len(np.intersect1d(grams[a], grams[b], assume_unique=True)) for a, b in zip(i, j, strict=True)], int)
    # Many pairs of few texts: count by products of an incidence matrix, some columns at a time.
    owner = np.repeat(np.arange(len(rows)), [len(grams[r]) for r in rows])
    _, column, count = np.unique(np.concatenate([grams[r] for r in rows]), return_inverse=True, return_counts=True)
    owner, column = owner[count[column] > 1], column[count[column] > 1]
    a, b = np.searchsorted(rows, i), np.searchsorted(rows, j)
    left, right = np.unique(a), np.unique(b)
    common = np.zeros((len(left), len(right)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], np.unique(column[order], return_inverse=True)[1]
    for k in range(0, int(column.max(initial=-1)) + 1, 8192):
        x, y = np.searchsorted(column, [k, k + 8192])
        part = np.zeros((len(rows), 8192), np.float32)
        part[owner[x:y], column[x:y] - k] = 1
        common += part[left] @ part[right].T
    return common[np.searchsorted(left, a), np.searchsorted(right, b)].astype(int)


def _matrix(table: pa.Table) -> np.ndarray:
    return np.concatenate([c.flatten().to_numpy() for c in table["bands"].chunks]).reshape(-1, BANDS)


def _cells(batches):
    """Tables of whole cells, and for each the pairs that are candidates there."""
    for table, starts in whole_groups(batches, "cell", "rep"):
        lo, hi, block, band = (table[c].to_numpy() for c in ("lo", "hi", "block", "band"))
        bands = _matrix(table)

        def live(starts=starts, lo=lo, hi=hi, block=block, band=band, bands=bands):
            for i, j in pairs(starts, lo, hi, block):
                on = candidates(bands, i, j, band[i])
                if len(on):
                    yield i[on], j[on]

        yield table, live()


def _involved(batches):
    """The rows of each cell that belong to a candidate pair."""
    for table, live in _cells(batches):
        hit = np.zeros(table.num_rows, bool)
        for i, j in live:
            hit[i] = hit[j] = True
        yield from table.filter(pa.array(hit)).to_batches()


def _links(batches):
    """Per row of a cell the copies it is linked to there, and the lowest id that links lead to."""
    for table, live in _cells(batches):
        rep, copies = table["rep"].to_numpy(), table["copies"].to_numpy()
        flat = [g for c in table["grams"].chunks for g in np.split(c.flatten().to_numpy(), np.cumsum(c.value_lengths())[:-1])]
        size = np.array([len(g) for g in flat])
        ends = [np.zeros(0, int)], [np.zeros(0, int)]
        for i, j in live:
            common = overlaps(flat, i, j)
            near = common >= SIMILARITY * (size[i] + size[j] - common) - 1e-9
            ends[0].append(i[near])
            ends[1].append(j[near])
        i, j = map(np.concatenate, ends)
        links = np.bincount(i, copies[j], len(rep)) + np.bincount(j, copies[i], len(rep))
        order = np.argsort(rep, kind="stable")
        place = np.argsort(order)
        low = rep[order][lowest_reached(len(rep), place[i], place[j])][place]
        on = links > 0
        yield pa.RecordBatch.from_arrays(
            [pa.array(rep[on]), pa.array(links[on].astype(np.int64)), pa.array(low[on])], ["rep", "links", "low"]
        )


def _batch_grams(batch: pa.RecordBatch):
    """Sorted distinct n-grams of each text of a batch, all n-grams, and their starts."""
    hashes = batch["hashes"]
    sizes = np.concatenate([[0], np.cumsum(hashes.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))]).astype(int)
    grams, starts = ngrams(hashes.flatten().to_numpy(zero_copy_only=False).astype(np.int64), sizes)
    return [np.unique(grams[a:b]) for a, b in zip(starts[:-1], starts[1:], strict=True)], grams, starts


def _digest(grams: np.ndarray) -> bytes | None:
    return hashlib.blake2b(grams.tobytes(), digest_size=16).digest() if len(grams) else None


def _sign(batches):
    for b in parts(batches):
        distinct, grams, starts = _batch_grams(b)
        bands = signatures(grams, starts)
        yield pa.RecordBatch.from_arrays(
            [b["doc_id"], pa.array([_digest(g) for g in distinct], pa.binary()),
             pa.ListArray.from_arrays(np.arange(len(bands) + 1, dtype=np.int32) * BANDS, pa.array(bands.ravel()))],
            ["doc_id", "digest", "bands"],
        )


def _with_grams(batches):
    """Replace the words of a row by its n-grams; rows whose text isn't the one signed go."""
    for b in parts(batches):
        distinct, _, _ = _batch_grams(b)
        same = [_digest(g) == d for g, d in zip(distinct, b["digest"].to_pylist(), strict=True)]
        grams = pa.array([g.view(np.int64) for g in distinct], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([b["rep"], b["cells"], grams], ["rep", "cells", "grams"]).filter(pa.array(same))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of near-duplicate texts among ``docs`` (``doc_id, text``).

    Returns ``doc_id, class_id, n_links``, one row per ``doc_id``: the smallest
    id that links lead to, and the number of other documents whose word
    5-grams overlap with its own by a Jaccard similarity of 0.8 or more.  A text
    of fewer than five words counts as one n-gram; texts without words, and
    null ones, link with nothing.  If rows share a ``doc_id``, one of their
    texts counts.  Rows without an id are left out.

    Texts with the same n-grams are one class and are compared once, with a
    count.  Pairs are made and judged inside a task and never leave it; a
    bucket of many texts is split into cells.
    """
    hashed = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), word_hashes(F.col("text")).alias("hashes"))
    signed = hashed.mapInArrow(_sign, "doc_id long, digest binary, bands array<long>")
    signed = durable(signed.groupBy("doc_id").agg(F.min(F.struct("digest", "bands")).alias("s")).select("doc_id", "s.*"))
    classes = durable(
        signed.where("digest is not null")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("rep"), F.count("*").alias("copies"), F.min("bands").alias("bands"))
    )
    buckets = into_cells(classes.select("rep", F.posexplode("bands").alias("band", "key")), ["band", "key"], "rep", BLOCK)
    cell = F.xxhash64("band", "key", "lo", "hi").alias("cell")
    buckets = buckets.select("rep", cell, "band", "lo", "hi", "block")
    rows = buckets.join(classes.select("rep", "bands", "copies"), "rep")
    schema = "rep long, cell long, band int, lo int, hi int, block int, bands array<long>, copies long"
    kept = durable(grouped(rows, "cell", "rep").mapInArrow(_involved, schema))

    place = F.struct("cell", "band", "lo", "hi", "block")
    cells_of = kept.groupBy("rep").agg(F.collect_list(place).alias("cells"))
    wanted = cells_of.join(classes.select("rep", "digest"), "rep")
    grams = hashed.join(wanted, hashed["doc_id"] == wanted["rep"]).select("rep", "digest", "cells", "hashes").mapInArrow(
        _with_grams,
        "rep long, cells array<struct<cell:long,band:int,lo:int,hi:int,block:int>>, grams array<long>",
    )
    full = (
        grams.select("rep", F.explode("cells").alias("at"), "grams")
        .select("rep", "at.*", "grams")
        .join(classes.select("rep", "bands", "copies"), "rep")
    )
    found = durable(grouped(full, "cell", "rep").mapInArrow(_links, "rep long, links long, low long"))

    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("rep").alias("a"), F.col("low").alias("b")))
    about = classes.join(links, "rep", "left").join(components, F.col("rep") == F.col("node"), "left").select(
        "digest", F.coalesce("component", "rep").alias("class_id"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
    )
    return signed.select("doc_id", "digest").join(about, "digest", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def documents_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group and number of links of every document."""
    return near_duplicates(read(spark, data_dir, "documents"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group the one with
    the smallest ``doc_id`` stays.  Rows without an id stay, and several rows
    of the ``doc_id`` that stays all do, so ids should be unique."""
    gone = near_duplicates(docs).where("doc_id != class_id").select("doc_id")
    return docs.alias("l").join(gone.alias("r"), F.col("l.doc_id") == F.col("r.doc_id"), "left_anti")
