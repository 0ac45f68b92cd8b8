"""Hash trees, URL rules and whitening against brute force.

All addresses and texts here are made up for the tests.
"""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabprep.llm import merkle, url_rules, whitening


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes):
    """Root of ``nodes`` and, per node, the (left, right) hashes on its way up."""
    paths, where = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 8] for i in range(0, len(nodes), 8)]
        for leaf, w in enumerate(where):
            run, at = runs[w // 8], w % 8
            paths[leaf].append(("".join(run[:at]), "".join(run[at + 1 :])))
        where = [w // 8 for w in where]
        nodes = [sha("".join(r)) for r in runs]
    return nodes[0], paths


def test_documents_manifest_equals_brute_force(spark, tmp_path):
    langs = ["en"] * 1300 + [None] * 9 + ["é"] * 64 + ["zh"] + ["de"] * 3
    odd = [None, "", "Zoë\n", "x" * 3000, "\U0001f600A"]
    rows = [(i * 7 % 9973, None if i % 11 == 0 else f"S{i % 3}", lang, None if i % 5 == 0 else i, odd[i % 5], "extra")
            for i, lang in enumerate(langs)]
    spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, leaf string").repartition(
        5).write.parquet(f"{tmp_path}/documents.parquet")

    def leaf(doc_id, source, lang, n_chars, text, *_):
        fields = (doc_id, source, lang, n_chars, text)
        return sha("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))

    trees = {}
    for lang in sorted(set(langs), key=lambda x: (x is not None, (x or "").encode())):
        members = sorted(r for r in rows if r[2] == lang)
        trees[lang] = ([r[0] for r in members], *climb([leaf(*r) for r in members]))
    root, upper = climb([t[1] for t in trees.values()])
    want = {}
    for (ids, subroot, paths), above in zip(trees.values(), upper):
        for doc_id, path in zip(ids, paths):
            want[doc_id] = (subroot, root, sha("".join(a + b for a, b in path + above)))
    got = merkle.documents_manifest(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    texts = {r[0]: r for r in rows}
    for r in got:
        row = texts[r.doc_id]
        assert (r.leaf, r.subroot, r.root, r.proof_sha256) == (leaf(*row), *want[r.doc_id])
        # Lower-casing changes only the texts with a capital letter from A to Z.
        tampered = int(spark_crc(r.doc_id)) % 3 == 0 and row[4] is not None and row[4] != lower(row[4])
        assert r.verified == (not tampered) == (r.folded_root == r.root)


def spark_crc(number):
    import zlib

    return zlib.crc32(str(number).encode())


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def test_manifest_of_one_leaf_and_none(spark):
    leaves = spark.createDataFrame([(None, 1, "ab", 5)], "group string, key long, leaf string, about long")
    assert [(r.leaf, r.subroot, r.root, r.proof) for r in merkle.manifest(leaves).collect()] == [("ab", "ab", "ab", [])]
    assert merkle.manifest(leaves.where("key > 1")).collect() == []


def test_urls_are_split_and_matched_with_the_longest_rule(spark):
    cases = {
        "http://WWW.Example.com/en/a?x=/net/": ("www.example.com", "/en/a", "www.example.com/en/", "allow"),
        "https://a.www.example.com/en/": ("a.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://shop.example.com/en/1#top": ("shop.example.com", "/en/1", "example.com/en/", "block"),
        "https://notexample.com/en/1": ("notexample.com", "/en/1", "com/", "allow"),
        "x://com": ("com", "", None, "allow"),
        "x://y://net/fr/": ("y:", "//net/fr/", None, "allow"),
        "ftp://É.NET/fr/\n?": ("É.net", "/fr/\n", "net/fr/", "block"),
        "net/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(i, u, "h", "z") for i, u in enumerate(cases)]
    got = url_rules.judge_urls(spark.createDataFrame(rows, "page_id long, url string, host string, rule string")).collect()
    assert {r.url: (r.host, r.path, r.rule) for r in got} == {u: c[:3] for u, c in cases.items()}
    assert all(r.verdict == cases[r.url][3] for r in got if r.rule)
    assert url_rules.judge_urls(spark.createDataFrame(rows[:0], "page_id long, url string, host string, rule string")).count() == 0


def test_mined_rules_judge_urls_that_no_listed_rule_covers(spark):
    kinds = [("net/es", "casino"), ("com/x", "garden"), ("org/q", "casino"), ("org/q", "garden"), ("org/q", "unseen")]
    rows = [(i, f"https://h{i % 7}.{kinds[i % 5][0]}/{kinds[i % 5][1]}-{i}") for i in range(500)]
    got = url_rules.judge_urls(spark.createDataFrame(rows + rows[:50], "page_id long, url string"))
    assert got.count() == 550
    for r in got.where("rule is null").collect():
        assert r.verdict == ("block" if "casino" in r.url else "allow"), r
        assert (r.held is None) == ("unseen" in r.url)


def test_pruned_rules_decide_like_all_frequent_combinations(spark):
    from itertools import combinations

    rng = np.random.default_rng(3)
    rows = [([t for t in "abcde" if rng.random() < 0.5], "block" if rng.random() < 0.6 else "allow") for _ in range(200)]
    got = url_rules.mine_rules(spark.createDataFrame(rows, "tokens array<string>, verdict string"), 0.02, 0.6).collect()
    best = {}
    for n in range(1, 6):
        for c in combinations("abcde", n):
            inside = [v for t, v in rows if set(c) <= set(t)]
            for v in ("allow", "block"):
                hits = inside.count(v)
                if hits >= 0.02 * len(rows) and hits >= 0.6 * len(inside):
                    sure = hits / len(inside)
                    if not any(set(d) < set(c) and w == v and s >= sure for (d, w), s in best.items()):
                        best[(c, v)] = sure
    assert {(tuple(r.antecedent), r.says): pytest.approx(r.confidence) for r in got} == best


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, n int")


@pytest.mark.parametrize("by_count", [False, True])
def test_whitening_equals_numpy(spark, by_count):
    rng = np.random.default_rng(5)
    x = (rng.normal(size=(60, 6)) * [3, 1, 0.5, 2, 0.1, 0.7]).astype(np.float32)
    rows = [(i, [float(v) for v in x[i % 60]], 1, 2) for i in range(80)] + [(100 + i, [float(v) for v in x[0]], 1, 2) for i in range(900)]
    bad = [(2000, None, 1, 2), (2001, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1, 2), (2002, [math.nan] * 6, 1, 2),
           (2003, [math.inf] * 6, 1, 2), (2004, [], 1, 2), (2005, [1.0], 1, 2)]
    got = whitening.whiten(vectors(spark, rows + bad), by_count=by_count).toPandas()
    grid = np.floor(256 * np.array([r[1] for r in rows])).astype(int)
    fit = grid if by_count else np.unique(grid, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    e, u = np.linalg.eigh(np.cov(fit.T, bias=True))
    e, u = e[::-1][:4], u[:, ::-1][:, :4]
    want = (grid - sums / n) @ u / np.sqrt(e)
    assert len(got) == 4 * len(rows) and (got.n == n).all() and got.identity_error.max() < 1e-9
    place = {r[0]: i for i, r in enumerate(rows)}
    for k, part in got.groupby("component"):
        at = part.vec_id.map(place)
        sign = np.sign((part.whitened.to_numpy() * want[at, k - 1]).sum())
        assert np.allclose(part.whitened, sign * want[at, k - 1]) and np.allclose(part.explained, e[k - 1] / np.cov(fit.T, bias=True).trace())
        assert part.deviation.tolist() == [int(((n * grid[i] - sums) ** 2).sum()) for i in at]


def test_whitening_of_constant_huge_and_no_vectors(spark):
    same = whitening.whiten(vectors(spark, [(i, [1.0, 2.0], 0, 0) for i in range(3)])).collect()
    assert len(same) == 6 and all((r.n, r.deviation, r.whitened, r.identity_error) == (1, 0, None, None) for r in same)
    huge = whitening.whiten(vectors(spark, [(1, [1e12], 0, 0), (2, [-1e12], 0, 0)])).collect()
    assert [(r.deviation, round(abs(r.whitened), 9)) for r in huge] == [(None, 1.0)] * 2
    assert whitening.whiten(vectors(spark, [(1, None, 0, 0)])).collect() == []
    flat = whitening.whiten(vectors(spark, [(i, [float(i), 1.0], 0, 0) for i in range(4)]))
    assert flat.where("component = 2").where(F.col("whitened").isNotNull()).count() == 0
