"""Quality rules whose thresholds follow each language and source.

Very short texts and those that repeat themselves fail anywhere.  All else is judged by what is usual
where a text comes from: a quantile sketch of each group (language and source) gives the bounds, so
that a table-heavy source or a language with long words isn't judged by the habits of another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.common import durable, let, read, words
from tabprep.operators.relational import broadcast_if_bounded

WINDOW = 8
SYMBOLS = "#*$%&|<>"


def _repeated_words(w: Column) -> Column:
    """How many of the words ``w`` lie in a run of ``WINDOW`` words that occurs
    twice or more: the hashes of all runs are sorted, equal neighbours give the
    places of the repeats, and the gaps between these the words covered."""

    def covered(places):
        gap = F.transform(
            places, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - p, F.lit(WINDOW)))
        )
        return F.aggregate(gap, F.lit(0), lambda a, x: a + x)

    def places(runs):
        order = lambda r: F.array_sort(F.transform(r, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twin = lambda s, x, i: (x["h"] == F.get(s, i - 1)["h"]) | (x["h"] == F.get(s, i + 1)["h"])
        found = let(order(runs), lambda s: F.filter(s, lambda x, i: F.coalesce(twin(s, x, i), F.lit(False))))
        return F.sort_array(F.transform(found, lambda x: x["i"]))

    starts = F.sequence(F.lit(1), F.size(w) - (WINDOW - 1))
    runs = F.transform(starts, lambda i: F.xxhash64(F.slice(w, i, WINDOW)))
    some = let(
        runs,
        lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), let(places(r), covered)).otherwise(F.lit(0)),
    )
    return F.when(F.size(w) > WINDOW, some).otherwise(F.lit(0))


def text_measures(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_words, word_chars, n_marks, n_symbols, n_dup_lines, n_repeat_words`` of ``text``.

    ``n_marks`` counts what is neither letter, digit nor white space.  Characters are code points.  A null text has no words and gets zeros.
    Columns of these names are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.regexp_replace(x, r"[\x20\x09-\x0D]", "") != "")
    n_chars = F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", ""))
    w = words(F.col("text"))
    of_words = let(w, lambda x: F.struct(F.size(x).alias("n"), _repeated_words(x).alias("repeats")))
    plain = F.length(F.translate(text, SYMBOLS, ""))
    measured = docs.withColumn("_words", of_words)
    return measured.withColumns(
        {
            "n_words": F.col("_words.n").cast("long"),
            "word_chars": n_chars.cast("long"),
            "n_marks": F.length(F.regexp_replace(text, r"[\p{L}\p{M}\p{N}\x20\x09-\x0D]+", "")).cast("long"),
            "n_symbols": (F.length(text) - plain).cast("long"),
            "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
            "n_repeat_words": F.col("_words.repeats").cast("long"),
        }
    ).drop("_words")


#: Ratios judged by quantiles, in thousandths: what is counted, per what, and the wider group that
#: helps where a group is small.  The number says how much of the group's median is mixed into each text's ratio: in a
#: short text a few marks or one long word mean little.
ADAPTIVE = {
    "marks": ("n_marks", "word_chars", 250, "source"),
    "word_length": ("word_chars", "n_words", 10, "lang"),
}
#: A text is suspect beyond the median plus so many times the distance from there to the upper quartile.
#: For a bell curve that is 6.7 standard deviations.  Up to a quarter of a group may be junk without moving the bound far.
SPREADS = 10.0
UPPER = 0.75
#: The wider group counts as much as so many rows of the group itself.
WIDER_ROWS = 20
#: Bounds of at most so many groups are broadcast; more are joined by a shuffle.
MAX_GROUPS = 100_000


def _measured(docs: DataFrame, min_words: int, max_repeat_pct: int) -> DataFrame:
    measured = text_measures(docs.select("doc_id", "text", "lang", "source")).drop("text")
    # Rounded up, so that texts which are all alike don't exceed their own median.
    ratios = {k: F.ceil(1000 * F.col(of) / F.greatest(F.lit(1), per)) for k, (of, per, *_) in ADAPTIVE.items()}
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_pct * F.col("n_words"))
    return measured.withColumns(ratios).withColumn("base_failed", failed)


def thresholds(measured: DataFrame) -> DataFrame:
    """Median and bound of the adaptive ratios per ``lang, source``, from the rows that
    passed the fixed rules.

    The sketch of a group is merged from partial ones, so a source with most of
    the rows costs no task more than the others.  Quantiles are averaged with those of the wider group by numbers of
    rows, so a group's own habits take over gradually as it grows.
    """
    passed = measured.where(~F.col("base_failed"))
    sketches = passed.groupBy("lang", "source").agg(
        F.count("*").alias("rows"), *[F.kll_sketch_agg_bigint(k).alias(k) for k in ADAPTIVE]
    )
    for key in ("lang", "source"):
        wider = passed.groupBy(F.col(key).alias("_key")).agg(
            *[F.kll_sketch_agg_bigint(k).alias(f"wide_{k}") for k, x in ADAPTIVE.items() if x[-1] == key]
        )
        sketches = sketches.join(wider, F.col(key).eqNullSafe(F.col("_key"))).drop("_key")

    def at(k: str, q: float) -> Column:
        own, wide = (F.kll_sketch_get_quantile_bigint(name, F.lit(q)) for name in (k, f"wide_{k}"))
        return (F.col("rows") * own + WIDER_ROWS * wide) / (F.col("rows") + WIDER_ROWS)

    usual = sketches.select("lang", "source", *[at(k, q).alias(f"{n}_{k}") for k in ADAPTIVE for n, q in (("mid", 0.5), ("up", UPPER))])
    bound = lambda k: F.col(f"mid_{k}") + SPREADS * (F.col(f"up_{k}") - F.col(f"mid_{k}"))
    return usual.select("lang", "source", *[f"mid_{k}" for k in ADAPTIVE], *[bound(k).alias(f"max_{k}") for k in ADAPTIVE])


def judge(docs: DataFrame, min_words: int = 20, max_repeat_pct: int = 30) -> DataFrame:
    """Measures and verdict of each document of ``docs`` (``doc_id, text, lang, source``).

    Returns one row per row: ``doc_id``, five measures, ``base_failed``
    (fewer than ``min_words`` words, or more than ``max_repeat_pct`` percent of
    them repeated), ``broken`` (names of the adaptive rules broken) and ``kept``.
    Null languages and sources form groups of their own; null and empty texts
    fail for want of words.  Other columns of ``docs`` are ignored.
    """
    measured = durable(_measured(docs, min_words, max_repeat_pct))
    bounds = broadcast_if_bounded(durable(thresholds(measured)), MAX_GROUPS).alias("r")
    same = F.col("l.lang").eqNullSafe(F.col("r.lang")) & F.col("l.source").eqNullSafe(F.col("r.source"))

    def rule(k: str, of: str, per: str, prior: int, _) -> Column:
        ratio = (1000 * F.col(of) + prior * F.col(f"mid_{k}")) / (F.col(per) + prior)
        # The last digits of a double may differ between texts that are alike.
        return F.when(ratio > F.col(f"max_{k}") + 1e-6, F.lit(k))

    return measured.alias("l").join(bounds, same, "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.array_compact(F.array(*[rule(k, *x) for k, x in ADAPTIVE.items()])).alias("broken"),
    ).withColumn("kept", ~F.col("base_failed") & (F.size("broken") == 0))


def documents_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge(read(spark, data_dir, "documents"))


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, unchanged.

    Rows that share a ``doc_id`` stay if any of them is kept.
    """
    good = judge(docs).where("kept").select("doc_id").distinct()
    same = F.col("l.doc_id").eqNullSafe(F.col("r.doc_id"))
    return docs.alias("l").join(good.alias("r"), same, "left_semi")
