"""URL filter: listed rules, and rules mined from the URLs that these decide.

Addresses that a listed rule covers are labelled examples.  FP-growth finds
combinations of their parts that nearly always go with one verdict.  Addresses
without a listed rule get the verdict of the surest combination that they hold.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.common import read, stored
from tabprep.operators.relational import broadcast_if_bounded

#: Verdict, host and path.  A rule covers its host and all subdomains, where the path starts alike.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
VERDICT = "verdict:"


def split_url(url: Column) -> tuple[Column, Column, Column]:
    """Host (``A-Z`` lower-cased), path, and what follows them; all empty for null or without ``://``."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    tail = F.substring(rest, F.length(host) + 1, F.length(rest))
    path = F.regexp_extract(tail, r"^[^?#]*", 0)
    return F.translate(host, CAPITALS, CAPITALS.lower()), path, F.substring(tail, F.length(path) + 1, F.length(tail))


def listed_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest of the ``rules`` that covers an address, and its verdict; null if none does."""
    rule, verdict = F.when(F.lit(False), F.lit("")), F.when(F.lit(False), F.lit(""))
    for says, of, start in sorted(rules, key=lambda r: -len(r[1] + r[2])):
        covers = ((host == of) | F.endswith(host, F.lit("." + of))) & F.startswith(path, F.lit(start))
        rule, verdict = rule.when(covers, F.lit(of + start)), verdict.when(covers, F.lit(says))
    return rule, verdict


def url_tokens(host: Column, path: Column, more: Column) -> Column:
    """The distinct parts of an address, each with where it stands: ``host:example``, ``path:en``, ``query:page``."""

    def parts(text: Column, kind: str) -> Column:
        found = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda t: F.regexp_like(t, F.lit(r"\p{L}")))
        return F.transform(found, lambda t: F.concat(F.lit(kind), t))

    return F.array_distinct(F.concat(parts(host, "host:"), parts(path, "path:"), parts(more, "query:")))


def held_rules(sets: DataFrame, rules: DataFrame) -> DataFrame:
    """Each row of ``sets`` beside each of the ``rules`` whose ``antecedent`` its ``tokens`` contain.

    Rules are indexed by their rarest token, so a set is only compared with rules that share it.
    """
    return sets.withColumn("token", F.explode("tokens")).join(broadcast_if_bounded(rules), "token").where(
        F.size(F.array_except("antecedent", "tokens")) == 0
    ).drop("token")


def mine_rules(labelled: DataFrame, min_support: float = 0.01, min_confidence: float = 0.8) -> DataFrame:
    """Token combinations that go with a verdict, from ``labelled`` (``tokens, verdict``).

    Returns ``token`` (the rarest), ``antecedent, says, confidence, support``.  Kept are combinations
    that, with their verdict, occur in a share of at least ``min_support`` of the rows and have that verdict in at least
    ``min_confidence`` of their own rows.  A combination goes if a part of it is as sure of the same verdict.
    """
    items = labelled.select(F.concat("tokens", F.array(F.concat(F.lit(VERDICT), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items)
    about = F.startswith(F.get("consequent", F.lit(0)), F.lit(VERDICT))
    mined = stored(model.associationRules.where(about).select(
        F.array_sort("antecedent").alias("antecedent"),
        F.substring(F.get("consequent", F.lit(0)), len(VERDICT) + 1, 1 << 20).alias("says"), "confidence", "support",
    ))
    single = model.freqItemsets.where(F.size("items") == 1).select(F.get("items", F.lit(0)).alias("token"), "freq")
    rarest = mined.withColumn("token", F.explode("antecedent")).join(single, "token").groupBy("antecedent", "says").agg(
        F.min(F.struct("freq", "token"))["token"].alias("token")
    )
    rules = stored(mined.join(rarest, ["antecedent", "says"]).select("token", "antecedent", "says", "confidence", "support"))
    longer = rules.select(
        F.col("antecedent").alias("tokens"), F.col("says").alias("of"), F.col("confidence").alias("sure"))
    needless = held_rules(longer, rules).where(
        (F.col("says") == F.col("of")) & (F.size("antecedent") < F.size("tokens")) & (F.col("confidence") >= F.col("sure"))
    )
    gone = needless.select(F.col("tokens").alias("antecedent"), F.col("of").alias("says")).distinct()
    return stored(rules.join(gone, ["antecedent", "says"], "left_anti"))


def judge_urls(pages: DataFrame, rules=RULES, min_support: float = 0.01, min_confidence: float = 0.8) -> DataFrame:
    """Verdict on each ``url`` of ``pages`` (``page_id, url``): ``allow`` or ``block``.

    Returns ``page_id, url, host, path, rule`` (the longest listed rule that covers the address, or null),
    ``verdict, held`` (the combination that decided, if one did) and its ``confidence``.  Addresses that neither a
    listed rule nor a mined one covers are allowed; so are null ones and those without ``://``.
    Repeated rows stay.

    ``rules`` are written into the query, so they should be some hundreds at most.
    """
    host, path, more = split_url(F.col("url"))
    parsed = pages.select("page_id", "url", host.alias("host"), path.alias("path"), more.alias("more"))
    rule, verdict = listed_rule(F.col("host"), F.col("path"), rules)
    known = parsed.select(
        "page_id", "url", "host", "path", rule.alias("rule"), verdict.alias("listed"), url_tokens(F.col("host"), F.col("path"), F.col("more")).alias("tokens")
    )
    labelled = known.where("listed is not null").select("tokens", F.col("listed").alias("verdict"))
    mined = mine_rules(labelled, min_support, min_confidence)
    # Of equally sure combinations the one with more examples decides, then "block".
    best = F.max(F.struct("confidence", "support", "says", "antecedent")).alias("best")
    open_rows = known.where("listed is null")
    found = held_rules(open_rows.select("page_id", "url", "tokens"), mined).groupBy("page_id", "url").agg(best)
    same = F.col("l.page_id").eqNullSafe(F.col("r.page_id")) & F.col("l.url").eqNullSafe(F.col("r.url"))
    return known.alias("l").join(found.alias("r"), same, "left").select(
        "l.page_id", "l.url", "host", "path", "rule",
        F.coalesce("listed", "best.says", F.lit("allow")).alias("verdict"),
        F.col("best.antecedent").alias("held"), F.col("best.confidence").alias("confidence"),
    )


def pages_judged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, listed rule and verdict of every page's address."""
    return judge_urls(read(spark, data_dir, "pages")).drop("url", "held", "confidence")
