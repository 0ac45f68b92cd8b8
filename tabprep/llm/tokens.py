"""SentencePiece encoding and decoding of whole corpora.

The pieces of a batch of texts are found all at once: a suffix array indexes
the distinct words of the batch, each piece of the vocabulary is looked up in
it by binary search, and every occurrence is an edge between two places of a
word.  The edges are relaxed in the order of their ends.  In byte-pair encoding
an edge may follow another only if no merge would have crossed the place where
they meet; exactly one chain of such edges spans a word, and it is the encoding.
"""

from __future__ import annotations

import os
import pickle
import re
from collections import defaultdict
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.common import read

SPACE = "▁"
#: Pieces never hold a space behind another character, and a line feed is no
#: piece, so words can be encoded one by one.
WORD = re.compile(r" +[^ \n]*|[^ \n]+|\n")
LAST = np.iinfo(np.int64).max


class Vocabulary:
    """The pieces of a byte-pair model and the order of its merges.

    ``piece`` numbers are ranks: merges of lower ones come first.  ``ids`` gives
    the ids of the model.
    """

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
        text = {i: model.id_to_piece(i) for i in range(size) if not special(i)}
        self.runs = {len(t): i for i, t in text.items() if len(t) > 1 and set(t) == {SPACE}}
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        order = sorted((i for i in text if i not in set(self.runs.values())), key=lambda i: (len(text[i]) > 1, -model.get_score(i), i))
        self.pieces = [text[i] for i in order]
        self.ids = np.array(order, np.int32)
        self.raw = [text[i].replace(SPACE, " ").encode() if i in text else b"" for i in range(size)]
        for b, i in enumerate(self.byte_ids):
            self.raw[i] = bytes([b])

        rank = {t: r for r, t in enumerate(self.pieces)}
        merges = {}
        for t, r in rank.items():
            for k in range(1, len(t)):
                if t[:k] in rank and t[k:] in rank:
                    merges[rank[t[:k]], rank[t[k:]]] = r
        self.parts = np.full((len(self.pieces), 2), -1)
        for t, r in rank.items():
            self.parts[r] = self._last_merge([rank[c] for c in t], merges)
        keys = np.array([a * len(self.pieces) + b for a, b in merges])
        sort = np.argsort(keys)
        self.merge_keys, self.merge_ranks = keys[sort], np.array(list(merges.values()))[sort]
        # A piece that its own characters don't merge into is never used.
        self.usable = np.array([len(t) == 1 or self.parts[r][0] >= 0 for t, r in rank.items()])

    @staticmethod
    def _last_merge(row: list[int], merges: dict) -> tuple[int, int]:
        while len(row) > 2:
            best = min((merges.get(p, LAST), k) for k, p in enumerate(zip(row, row[1:], strict=False)))
            if best[0] == LAST:
                return -1, -1
            row[best[1] : best[1] + 2] = [best[0]]
        return (row[0], row[1]) if len(row) == 2 and tuple(row) in merges else (-1, -1)

    def merged(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of the piece that two neighbours merge into, or ``LAST``."""
        key = a * len(self.pieces) + b
        at = np.minimum(np.searchsorted(self.merge_keys, key), len(self.merge_keys) - 1)
        return np.where(self.merge_keys[at] == key, self.merge_ranks[at], LAST)

    def may_meet(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether piece ``b`` can follow ``a``: undo the merges of both, latest first,
        and see that none of the states on the way would have merged across."""
        good = np.ones(len(a), bool)
        live, limit = np.arange(len(a)), np.full(len(a), LAST)
        while len(live):
            across = self.merged(a, b) < limit
            good[live[across]] = False
            made_a, made_b = (np.where(self.parts[x, 0] >= 0, x, -1) for x in (a, b))
            on = ~across & ((made_a >= 0) | (made_b >= 0))
            live, a, b, made_a, made_b = live[on], a[on], b[on], made_a[on], made_b[on]
            undo = made_a > made_b
            # Of equal merges the left one comes first.
            limit = np.where(undo, made_a, made_b + 1)
            a, b = np.where(undo, self.parts[a, 1], a), np.where(undo, b, self.parts[b, 0])
        return good


def suffix_array(codes: np.ndarray, depth: int) -> np.ndarray:
    """Starts of the suffixes of ``codes`` in the order of their first ``depth`` symbols."""
    symbols, rank = np.unique(codes, return_inverse=True)
    step, bits = 1, int(len(symbols) + 1).bit_length()
    rank = rank + 1
    while True:
        # As many further symbols, or blocks of ranks, as fit into one sort key.
        key, k = rank, 1
        while (k + 1) * bits <= 63 and k * step < depth:
            key = (key << bits) | np.concatenate([rank[k * step :], np.zeros(min(k * step, len(rank)), np.int64)])
            k += 1
        order = np.argsort(key)
        step *= k
        if step >= depth or not len(codes):
            return order
        new = np.cumsum(np.concatenate([[True], key[order[1:]] != key[order[:-1]]]))
        rank = np.empty_like(new)
        rank[order] = new
        bits = int(new[-1] + 1).bit_length()


def occurrences(codes: np.ndarray, order: np.ndarray, pieces: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The range of ``order`` whose suffixes begin with each row of ``pieces``.

    The range is narrowed symbol by symbol; within it suffixes are sorted by the next one.
    """

    def first_at_least(a, b, depth, wanted):
        while (a < b).any():
            mid = (a + b) // 2
            less = codes[order[np.minimum(mid, len(order) - 1)] + depth] < wanted
            a, b = np.where((a < b) & less, mid + 1, a), np.where((a < b) & ~less, mid, b)
        return a

    # Suffixes end in a symbol smaller than all others.
    codes = np.concatenate([codes, np.full(pieces.shape[1], -1)])
    low, high = np.zeros(len(pieces), np.int64), np.full(len(pieces), len(order))
    for d in range(pieces.shape[1]):
        on = np.flatnonzero((sizes > d) & (low < high))
        a, b, c = low[on], high[on], pieces[on, d]
        low[on], high[on] = first_at_least(a, b, d, c), first_at_least(a, b, d, c + 1)
    return low, high


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``start .. start + size - 1`` of each pair, one after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _codes(texts: list[str]) -> np.ndarray:
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64) + 1


def encode_words(words: list[str], v: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Ids of distinct words, one after the other, and how many each has.

    Words begin with one space or none and hold no other.  Characters without a
    piece become the ids of their bytes.
    """
    size = np.array([len(w) for w in words])
    begin = np.concatenate([[0], np.cumsum(size + 1)[:-1]])
    codes = np.zeros(size.sum() + len(size), np.int64)
    codes[ranges(begin, size)] = _codes(words)

    length = np.array([len(p) for p in v.pieces])
    symbols = np.full((len(v.pieces), length.max()), -1)
    symbols[np.repeat(np.arange(len(length)), length), ranges(np.zeros_like(length), length)] = _codes(
        [p.replace(SPACE, " ") for p in v.pieces]
    )
    order = suffix_array(codes, symbols.shape[1])
    low, high = occurrences(codes, order, symbols, np.where(v.usable, length, 0))
    number = np.where(v.usable, high - low, 0)
    start, piece = order[ranges(low, number)], np.repeat(np.arange(len(length)), number)
    # Characters without a piece are edges of their own, which merge with nothing.
    unknown = codes > 0
    unknown[start[length[piece] == 1]] = False
    start = np.concatenate([start, np.flatnonzero(unknown)])
    piece = np.concatenate([piece, np.full(unknown.sum(), len(length))])
    length = np.append(length, 1)

    word = np.repeat(np.arange(len(words)), size + 1)
    end = start + length[piece]
    offset = end - begin[word[start]]
    sort = np.argsort(offset.astype(np.min_scalar_type(offset.max(initial=0))), kind="stable")
    start, piece, end = start[sort], piece[sort], end[sort]
    last = np.full(len(codes), -1)
    cuts = np.cumsum(np.bincount(offset))
    at_begin = np.zeros(len(codes), bool)
    at_begin[begin] = True
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        before, now = last[start[a:b]], piece[a:b]
        good = at_begin[start[a:b]]
        check = np.flatnonzero(~good & (before >= 0))
        plain = (before[check] < len(v.pieces)) & (now[check] < len(v.pieces))
        good[check[~plain]] = True
        good[check[plain]] = v.may_meet(before[check[plain]], now[check[plain]])
        last[end[a:b][good]] = now[good]

    at, live, steps = begin + size, np.flatnonzero(size > 0), []
    while len(live):
        now = last[at[live]]
        at[live] -= length[now]
        steps.append((live, now, at[live]))
        live = live[at[live] > begin[live]]
    if not steps:
        return np.zeros(0, np.int32), np.zeros(len(words), int)
    owner, piece, place = (np.concatenate(x)[::-1] for x in zip(*steps, strict=True))
    sort = np.argsort(owner, kind="stable")
    owner, piece, place = owner[sort], piece[sort], place[sort]
    ids, counts = np.append(v.ids, 0)[piece], np.ones(len(piece), int)
    odd = np.flatnonzero(piece == len(v.pieces))
    raw = [chr(c - 1).encode("utf-8", "replace") for c in codes[place[odd]]]
    counts[odd] = [len(r) for r in raw]
    ids = np.repeat(ids, counts)
    if len(odd):
        ids[ranges((np.cumsum(counts) - counts)[odd], counts[odd])] = v.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
    return ids.astype(np.int32), np.bincount(owner, counts, len(words)).astype(int)


def _spaces(n: int, v: Vocabulary) -> list[int]:
    """Ids of ``n`` spaces.  Merges of spaces are the last ones, all of one rank,
    so the leftmost possible one comes first; the longest piece merges no more."""
    longest = max(v.runs, default=1)
    row = [1] * (n % longest)
    while (k := next((k for k in range(len(row) - 1) if row[k] + row[k + 1] in v.runs), None)) is not None:
        row[k : k + 2] = [row[k] + row[k + 1]]
    one = int(v.ids[v.pieces.index(SPACE)])
    return [v.runs.get(size, one) for size in [longest] * (n // longest) + row]


class Encoder:
    """Encodes texts by the distinct words they add to those it has seen.

    It forgets all words when it knows ``max_words``, so its memory is bounded;
    the ids don't depend on what it has seen.
    """

    def __init__(self, v: Vocabulary, max_words: int = 500_000, part: int = 100_000):
        self.v, self.max_words, self.part = v, max_words, part
        self.index: defaultdict[str, int] | None = None

    def forget(self) -> None:
        self.index = defaultdict()
        self.index.default_factory = self.index.__len__
        self.ids, self.first, self.count = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def learn(self) -> None:
        """Encode the words met since the last call."""
        v = self.v
        words = list(islice(self.index, len(self.first), None))
        if not words:
            return
        ids, count = encode_words([" " + w.lstrip(" ") if w[0] == " " else w for w in words], v)
        first = np.cumsum(count) - count
        # More than one space before a word: all but the last, and that too if it stayed alone.
        one, more, size = int(v.ids[v.pieces.index(SPACE)]), [ids], len(ids)
        for k, w in enumerate(words):
            if w[:2] == "  ":
                own = ids[first[k] : first[k] + count[k]]
                spaces, alone = len(w) - len(w.lstrip(" ")), own[0] == one
                new = np.concatenate([_spaces(spaces - (not alone), v), own[1:] if alone else own]).astype(np.int32)
                more.append(new)
                first[k], count[k] = size, len(new)
                size += len(new)
        self.first = np.concatenate([self.first, first + len(self.ids)])
        self.count = np.concatenate([self.count, count])
        self.ids = np.concatenate([self.ids, *more])

    def encode(self, texts: list[str | None]) -> list[np.ndarray | None]:
        """Ids of each text; null for null, none for an empty text."""
        out: list[np.ndarray | None] = []
        begin = 0
        while begin < len(texts):
            if self.index is None or len(self.index) > self.max_words:
                self.forget()
            found, end = [], begin
            while end < len(texts) and len(self.index) - len(self.first) < self.part:
                t = texts[end]
                found.append(np.fromiter(map(self.index.__getitem__, WORD.findall(" " + t)), np.int32) if t else t)
                end += 1
            self.learn()
            for f in found:
                empty = None if f is None else np.zeros(0, np.int32)
                out.append(self.ids[ranges(self.first[f], self.count[f])] if isinstance(f, np.ndarray) else empty)
            begin = end
        return out


@cache
def vocabulary(model_file: str) -> Vocabulary:
    return Vocabulary(model_file)


def _model_file(model_file: str | None) -> str:
    return model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _encoder(spark: SparkSession, model_file: str | None):
    """Turns a batch of texts into token ids, in a worker."""
    # A worker keeps the encoder, and so the words it has met, from task to task.
    box = spark.sparkContext.broadcast({"dump": cloudpickle.dumps(Encoder(vocabulary(_model_file(model_file))))})

    def tokens(texts: pa.Array) -> pa.Array:
        own = box.value
        encoder = own.get("encoder") or own.setdefault("encoder", pickle.loads(own["dump"]))
        return pa.array(encoder.encode(texts.to_pylist()), pa.list_(pa.int32()))

    return tokens


def _decoder(spark: SparkSession, model_file: str | None):
    """Turns a batch of token ids into texts, in a worker."""
    raw = spark.sparkContext.broadcast(vocabulary(_model_file(model_file)).raw)

    def texts(ids: pa.Array) -> pa.Array:
        pieces = pa.array(raw.value, pa.large_binary()).take(ids.flatten())
        ends = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy())
        lists = pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), pieces)
        joined = pc.binary_join(lists, pa.scalar(b"", pa.large_binary())).to_pylist()
        known = ids.is_valid().to_pylist()
        return pa.array([t.decode("utf-8", "replace")[1:] if k else None for t, k in zip(joined, known, strict=True)], pa.string())

    return texts


def _converted(df: DataFrame, column: str, convert, schema: str) -> DataFrame:
    """``doc_id`` and the columns of ``schema``, which ``convert`` makes of a batch of ``column``."""

    def run(batches):
        for batch in batches:
            for k in range(0, batch.num_rows, 1000):
                b = batch.slice(k, 1000)
                made = convert(b[column])
                yield pa.RecordBatch.from_arrays([b["doc_id"], *made.values()], ["doc_id", *made])

    kind = df.schema["doc_id"].dataType.simpleString()
    return df.select("doc_id", column).mapInArrow(run, f"doc_id {kind}, {schema}")


def encode(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """``doc_id, tokens`` for each row of ``docs`` (``doc_id, text``).

    The ids equal those of the SentencePiece library, except that the mark which
    stands for a space in pieces is kept as itself where a text holds it.  A null text has null
    tokens, an empty one none.  ``model_file`` is read where the session runs;
    by default it is ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``.
    """
    tokens = _encoder(docs.sparkSession, model_file)
    return _converted(docs, "text", lambda t: {"tokens": tokens(t)}, "tokens array<int>")


def decode(tokens: DataFrame, model_file: str | None = None) -> DataFrame:
    """``doc_id, text`` for each row of ``tokens`` (``doc_id, tokens``); the inverse of ``encode``."""
    texts = _decoder(tokens.sparkSession, model_file)
    return _converted(tokens, "tokens", lambda t: {"text": texts(t)}, "text string")


def encode_and_decode(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """``doc_id, tokens, text, restored`` for each row of ``docs`` (``doc_id, text``), in one pass.

    ``text`` is decoded from the tokens, and ``restored`` tells whether it equals the given one.  Nulls stay null and count
    as restored.
    """
    tokens, texts = _encoder(docs.sparkSession, model_file), _decoder(docs.sparkSession, model_file)

    def both(given: pa.Array) -> dict[str, pa.Array]:
        ids = tokens(given)
        back = texts(ids)
        return {"tokens": ids, "text": back, "restored": pc.fill_null(pc.equal(given, back), True)}

    return _converted(docs, "text", both, "tokens array<int>, text string, restored boolean")


def documents_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as token ids, and whether these give its text back: ``doc_id, n_tokens, tokens, decoded_sha256, restored``."""
    return encode_and_decode(read(spark, data_dir, "documents")).select(
        "doc_id", F.coalesce(F.size("tokens"), F.lit(0)).cast("long").alias("n_tokens"), "tokens",
        F.sha2("text", 256).alias("decoded_sha256"), "restored",
    )
