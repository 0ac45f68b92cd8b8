"""Corpus operators against brute force, round trips and held-out texts.

All texts, names, addresses and numbers here are made up for the tests.
"""

import collections
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabprep.llm import embeddings, licences, lines, mixing, neardup, passages, pii, quality, tokens, toxicity

LETTERS = "ka lo mi ne ru sa ti vo ze bu da fi".split()


def prose(n, seed):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(LETTERS, rng.integers(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    a, b = prose(300, 1), prose(120, 2)
    near = a.split()
    near[10], near[200] = "other", "words"
    return [a, a, " ".join(near), b, b + "\n" + a[:900], prose(80, 3), "", None, "one two", "one two", "x" * 5000,
            "é" * 300 + a[300:700], " \n\t ", prose(20_000, 4)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 5 == 4 else "en", None if i % 4 == 3 else f"s{i % 3}", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, copies int").cache()


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_personal_data_plain_and_disguised():
    text = "mail ann.lee@mail.example.com or +1 (020) 555-0199, from 10.0.0.300 10.0.0.30, card 4111 1111 1111 1111."
    found = {(k, text[a:b]) for k, a, b, _ in pii.find_all(text)}
    assert found == {("email", "ann.lee@mail.example.com"), ("phone", "+1 (020) 555-0199"), ("ip", "10.0.0.30"),
                     ("card", "4111 1111 1111 1111")}
    for text, kind, part in [
        ("é write ann [at] mail (dot) com ok", "email", "ann [at] mail (dot) com"),
        ("call plus one five five five one two three four five six", "phone", "plus one five five five one two three four five six"),
        ("at ann at mail dot org today", "email", "ann at mail dot org"),
        ("ann at mail.com", "email", "ann at mail.com"),
        ("ruf plus 44 20 7946 0958 an", "phone", "plus 44 20 7946 0958"),
        ("call +44 20 79 four 6 0958", "phone", "+44 20 79 four 6 0958"),
        ("from 10.0.0.\U0001d7d1 today", "ip", "10.0.0.\U0001d7d1"),
        ("schreib ann at firma dot de bitte", "email", "ann at firma dot de"),
        ("ann at mail.firma.co.uk", "email", "ann at mail.firma.co.uk"),
        ("scrivi a ann at ditta dot it", "email", "ann at ditta dot it"),
    ]:
        assert [(k, text[a:b], d) for k, a, b, d in pii.find_all(text)] == [(kind, part, True)]
    assert pii.find_all("look at the dot in the middle of one two three") == [] == pii.find_all(None)
    for text in ("We were at home.It rained.", "Visit us at example.com", "available at www.example.org", "it at github.com", "meeting at 10.30.it"):
        assert pii.find_all(text) == [], text


def test_numbers_match_plain_patterns():
    """Base finds of addresses, cards and phones, by patterns that may try every start."""
    rng = np.random.default_rng(1)
    kinds = {"ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    count = collections.Counter()
    for i in range(6000):
        text = "".join(rng.choice(list("0123456789" * 2 + ".. -+a("[: i % 8]), 44))
        text += f" 4111-1111 1111 111{i % 10} {i % 300}.0.0.{i % 290}"
        want = []
        for kind, pattern in kinds.items():
            for m in re.finditer(pattern, text):
                digits = [int(c) for c in m[0] if c.isdigit()]
                twice = [d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(reversed(digits))]
                if {"ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                    "card": 12 <= len(digits) <= 19 and sum(twice) % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]:
                    want.append((kind, *m.span()))
        got = [s for s in pii.find_plain(text) if s[0] != "email"]
        assert sorted(got) == sorted(want), text
        count.update(k for k, *_ in want)
    assert min(count.values()) > 100 and len(count) == 3


def test_licences_are_told_apart(spark):
    cases = {
        "Distributed under the GPL, version 2.": ["gpl"], "Released under GPLv3.": ["gpl"], "This work is CC BY-SA 4.0.": ["cc_by_sa"],
        "Licensed under the Eclipse Public License 2.0.": ["epl"], "Licensed under CC BY-ND 4.0.": ["cc_by_nd"],
        "This code is not licensed under the MIT License.": [], "This code is licensed under the MIT License.": ["mit"],
    }
    rows = [(i, t) for i, t in enumerate(cases)] + [(100 + i, prose(20, i)) for i in range(50)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in licences.find_licences(df, 20).collect()}
    assert [got[i].families for i in range(len(cases))] == list(cases.values())
    assert {r.doc_id: r for r in licences.find_licences(df.repartition(7), 20).collect()} == got


def test_personal_data_matches_plain_patterns():
    rng = np.random.default_rng(0)
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for _ in range(3000):
        text = "".join(rng.choice(list("a1.@- _"), 30))
        assert [s[1:] for s in pii.find_plain(text) if s[0] == "email"] == [m.span() for m in email.finditer(text)]


def test_near_duplicates_equal_brute_force(docs, texts):
    got = {r.doc_id: (r.class_id, r.n_links) for r in neardup.near_duplicates(docs).collect()}
    grams = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := split(t)) else set() for t in texts]
    for i, a in enumerate(grams):
        linked = [j for j, b in enumerate(grams) if i != j and a and len(a & b) >= 0.8 * len(a | b)]
        assert got[i] == (min([i, *linked]), len(linked)), i
    kept = {r.doc_id for r in neardup.one_of_each(docs).collect()}
    assert kept == {i for i, (c, _) in got.items() if c == i}


def test_bucket_of_many_texts_is_split(spark, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK", 8)
    base = prose(200, 9).split()
    rows = [(i, " ".join([*base[:i], f"w{i}", *base[i + 1 :]])) for i in range(60)]
    got = neardup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.class_id, r.n_links) for r in got} == {(0, 59)}


def test_repeated_passages_equal_brute_force(docs, texts):
    raw = [(t or "").encode() for t in texts]
    count = collections.Counter(t[p : p + 200] for t in raw for p in range(len(t) - 199))
    for r in passages.drop_repeated_passages(docs).collect():
        t = raw[r.doc_id]
        gone = np.zeros(len(t), bool)
        for p in range(len(t) - 199):
            if count[t[p : p + 200]] > 1:
                gone[p : p + 200] = True
        kept = bytes(b for b, g in zip(t, gone, strict=True) if not g)
        assert (r.n_bytes, r.n_removed, bytes(r.kept)) == (len(t), int(gone.sum()), kept), r.doc_id


def test_quality_measures_equal_brute_force(docs, texts):
    for r in quality.judge(docs).collect():
        t, w = texts[r.doc_id] or "", split(texts[r.doc_id])
        runs = [tuple(w[i : i + 8]) for i in range(len(w) - 7)]
        count = collections.Counter(runs)
        repeated = {i + k for i, x in enumerate(runs) if count[x] > 1 for k in range(8)}
        full = [x for x in t.split("\n") if split(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), sum(t.count(c) for c in "#*$%&|<>"), len(full) - len(set(full)), len(repeated))
        assert r.base_failed == (len(w) < 20 or 100 * len(repeated) > 30 * len(w))


def test_quality_thresholds_follow_the_source(spark):
    rows = [(i, prose(60, i) + " #*" * (12 if i % 20 == 0 else 0), "en", "s") for i in range(200)]
    bad = quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).where("not kept")
    assert {r.doc_id for r in bad.collect()} == set(range(0, 200, 20))


def test_quality_of_small_groups_and_long_words(spark):
    table = lambda i: " ".join(w + " |" * (k % 3 == 0) for k, w in enumerate(prose(60, i).split()))
    unspaced = lambda i: " ".join(prose(25, 100 * i + k).replace(" ", "") for k in range(30))
    rows = [(i, prose(60, i), "en", "plain") for i in range(200)]
    rows += [(200 + i, table(i), "en", "small tables") for i in range(10)] + [(300 + i, table(i), "en", "tables") for i in range(60)]
    rows += [(400 + i, unspaced(i), "zh", "plain") for i in range(10)] + [(500, table(500), "en", "plain"), (501, unspaced(501), "en", "plain")]
    got = quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).where("not kept").collect()
    assert {r.doc_id: r.broken for r in got} == {500: ["marks"], 501: ["word_length"]}


def test_every_source_has_bounds_of_its_own(spark):
    prices = lambda i: " ".join(w + " $5;" * (k % 2) for k, w in enumerate(prose(300, i).split()))
    rows = [(i, prose(300, i).replace(" ", ", ", i % 30), "en", "plain") for i in range(90)] + [(100 + i, prices(i), "en", "prices") for i in range(60)]
    docs = spark.createDataFrame(rows + [(200, prices(200), "en", "plain")], "doc_id long, text string, lang string, source string")
    bounds = {r.source: r.max_marks for r in quality.thresholds(quality._measured(docs, 20, 30)).collect()}
    assert 2 * bounds["plain"] < bounds["prices"]
    assert {r.doc_id for r in quality.judge(docs).where("not kept").collect()} == {200}


def test_lines_give_text_back_and_first_passage_stays(spark):
    shared = "\n".join(prose(9, 50 + i) for i in range(12))
    own = ["\n".join(prose(8, 100 * k + i) for i in range(6)) for k in range(3)]
    rows = [(0, own[0] + "\n" + shared), (1, own[1] + "\n" + shared + "\n" + own[2]), (2, None), (3, ""), (4, "a\n\n")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    back = df.select("doc_id", F.array_join(F.transform(lines.line_chunks(F.col("text")), lambda c: c["text"]), "\n")).collect()
    assert {r[0]: r[1] for r in back} == {i: t or "" for i, t in rows}
    got = {r.doc_id: r for r in lines.drop_repeated_chunks(df).collect()}
    assert got[0].text == rows[0][1] and got[2].text is None and got[4].text == "a\n\n"
    assert got[1].n_removed >= 4 and own[2].split("\n")[-1] in got[1].text and own[1].split("\n")[0] in got[1].text


def test_line_dedup_equals_brute_force(spark):
    rng = np.random.default_rng(8)
    pool = [prose(3, 900 + i) for i in range(40)]
    passage = lambda: pool[(a := int(rng.integers(30))) : a + int(rng.integers(2, 11))]
    texts = []
    for i in range(60):
        parts = [[prose(4, 5000 + 100 * i + k) for k in range(rng.integers(1, 6))] if rng.random() < 0.6 else passage() for _ in range(4)]
        texts.append("\n".join(sum(parts, [])))
    texts += [texts[3], texts[5] + "\n" + texts[3]]
    seen, want = {}, []
    for i, text in enumerate(texts):
        full, gone = text.split("\n"), set()
        for k, pair in enumerate(zip(full, full[1:])):
            first = seen.setdefault(pair, (i, k))
            if first != (i, k) and first != (i, k - 1):
                gone |= {k, k + 1}
        want.append(([x for k, x in enumerate(full) if k not in gone], len(gone)))
    df = spark.createDataFrame([(i, t, 99) for i, t in enumerate(texts)], "doc_id long, text string, n_removed int").repartition(4)
    got = {r.doc_id: r for r in lines.drop_repeated_chunks(df).collect()}
    assert [(got[i].text.split("\n") if got[i].text else [], got[i].n_removed) for i in range(len(texts))] == want
    assert {r.n_removed for r in lines.without_repeated_chunks(df).collect()} == {99}


def test_short_passages_go_up_to_their_ends(spark):
    line = lambda k: prose(8, 7000 + k)
    rows, want = [], {}
    for n in range(2, 9):
        shared = [line(100 * n + i) for i in range(n)]
        shared[0] += "\n" * (n % 2)
        for k in range(3):
            before, after = [line(100 * n + 20 + 10 * k + i) for i in range(k)], [line(100 * n + 60 + 10 * k + i) for i in range(3 - k)]
            rows.append((10 * n + k, "\n".join(before + shared + after)))
            want[10 * n + k] = (rows[-1][1], 0) if k == 0 else ("\n".join(before + after), n + n % 2)
    rows += [(100, "\n".join(["same line"] * 3)), (101, f"{line(1)}\nsame line\n{line(2)}")]
    want |= {100: (rows[-2][1], 0), 101: (rows[-1][1], 0)}
    got = lines.drop_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.n_removed) for r in got} == want


def test_mix_meets_targets(docs, spark):
    got = mixing.mix_sources(docs).toPandas()
    for _, g in got.groupby("source", dropna=False):
        assert abs(g.taken.sum() - g.target.iloc[0]) < 1 and (g.taken <= 2 * g["size"]).all()
        assert g["size"].sum() == g.source_size.iloc[0]
    assert abs(got.taken.sum() - 1.5 * got["size"].sum()) < 10
    assert mixing.mixed_documents(docs).columns == docs.columns
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), (None, 1000)], "source string, source_size long")
    want = {"a": 200.0, "b": (3150 - 200) / 3, None: 2 * (3150 - 200) / 3}
    assert {r.source: r.target for r in mixing.source_targets(sizes).collect()} == pytest.approx(want)


def test_tokens_equal_the_library_and_decode_back(docs, texts):
    sentencepiece = pytest.importorskip("sentencepiece")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    encoded = tokens.encode(docs, file)
    got = {r.doc_id: r.tokens for r in encoded.collect()}
    assert got == {i: None if t is None else model.encode(t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.text for r in tokens.decode(encoded, file).collect()} == dict(enumerate(texts))
    rng = np.random.default_rng(1)
    odd = ["".join(rng.choice(list("abcdething .,1é漢😀\n   "), rng.integers(1, 60))) for _ in range(500)]
    assert [x.tolist() for x in tokens.Encoder(tokens.vocabulary(file)).encode(odd)] == model.encode(odd)


def test_registered_jobs_return_their_columns(spark, docs, texts, tmp_path):
    """Each job over a small corpus with null, empty, repeated and long texts."""
    docs.withColumn("n_chars", F.length("text").cast("long")).write.parquet(f"{tmp_path}/documents.parquet")
    docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic")).write.parquet(f"{tmp_path}/labels.parquet")
    jobs = {
        pii.documents_personal_data: "doc_id n_email n_ip n_card n_phone base_sha256 spans",
        toxicity.documents_toxicity: "doc_id held_out score predicted",
        tokens.documents_tokens: "doc_id n_tokens tokens decoded_sha256 restored",
        quality.documents_quality: "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept",
        passages.documents_repeated_passages: "doc_id n_bytes n_removed n_spans kept_sha256",
        mixing.documents_mix: "doc_id size source_size target taken",
    }
    for job, columns in jobs.items():
        found = job(spark, str(tmp_path))
        rows = found.collect()
        assert set(columns.split()) <= set(found.columns), job
        assert sorted(r.doc_id for r in rows) == list(range(len(texts))), job
        if "restored" in found.columns:
            assert all(r.restored for r in rows)
        if "held_out" in found.columns:
            assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and r.predicted == (r.score >= 0.7) for r in rows)


def test_toxicity_on_texts_not_seen_in_fitting(spark):
    bad = ["zorgface", "idiot", "worthless"]
    rows = [(i, f"{prose(30, i)} you {bad[i % 3]} {prose(20, -i % 999)}" if i % 4 == 0 else prose(50, i), int(i % 4 == 0)) for i in range(800)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    grammar = toxicity.fit(df.where("doc_id < 600"))
    new = toxicity.score(df.where("doc_id >= 600"), grammar).join(df, "doc_id").collect()
    assert sum((r.score >= 0.7) == (r.toxic == 1) for r in new) >= 0.97 * len(new)
    empty = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert all(0 <= r.score < 0.3 for r in toxicity.score(empty, grammar).collect())
    known = toxicity.Grammar({"idiot": 2.0}).automaton()
    assert toxicity.features("you are not idiot", known)[0] < toxicity.features("you are idiot", known)[0]


def test_composed_transducers_mark_like_each_on_its_own():
    rng = np.random.default_rng(8)
    known = ["you", "not", "said", "never", *["stone", "river", "cloud"] * 4]
    for _ in range(200):
        clause = list(rng.choice(known, rng.integers(0, 25)))
        want = [
            tuple(any(w in t.words for w in [*clause[max(0, i - t.behind) : i], *clause[i + 1 : i + 1 + t.ahead]]) for t in toxicity.TRANSDUCERS)
            for i in range(len(clause))
        ]
        assert toxicity.marks(clause) == want


def test_factors_of_marks_are_learned(spark):
    """Negated insults are harmless in one set of texts and as bad as others in the second; all texts are made up."""
    grammar = toxicity.Grammar({"idiot": 4.0})
    factors = []
    for negated_is_toxic in (0, 1):
        rows = [(f"{prose(20, i)}. a stone idiot", 1) for i in range(200)] + [(prose(20, i), 0) for i in range(600)]
        rows += [(f"{prose(20, i)}. not a stone idiot", negated_is_toxic) for i in range(200)]
        factors.append(toxicity.learn_factors(spark.createDataFrame(rows, "text string, toxic int"), grammar))
    harmless, bad = factors
    assert harmless[1] < 0.15 and bad[1] > 0.8 and harmless[0] == bad[0] == 1.25


def test_threats_count_towards_their_object():
    """The sentences are made up for the test."""
    automaton = toxicity.Grammar({}).automaton()
    heaviest = lambda text, a=automaton: toxicity.features(text, a)[0]
    for text in ["I will kill you", "We will hurt every single one of you people", "Ich werde dich morgen umbringen", "Je vais te tuer",
                 "Je vais vous tuer", "Voy a matarte", "They should be shot. You will be murdered"]:
        assert heaviest(text) > 1, text
    for text in ["he will shoot a film", "They shoot a film about you", "He will shoot a film and you will like it", "You have a stable job",
                 "He will shoot a film. You know"]:
        assert heaviest(text) == 0, text
    learned = toxicity.Grammar({"kill": 4.0}).automaton()
    assert heaviest("kill", learned) > 1 and heaviest("I will kill you", learned) > heaviest("I will kill you")
    assert heaviest("idiot that you are", toxicity.Grammar({"idiot": 2.5}).automaton()) > heaviest("idiot", toxicity.Grammar({"idiot": 2.5}).automaton())


def test_licences(spark):
    rows = [(0, f"{prose(9, 1)}\nReleased under the MIT License."), (1, "He lost his driving license."), (2, None), (3, ""),
            (4, "Licensed under the Apache License, Version 2.0.\nLicensed under CC BY-NC 4.0.")]
    got = {r.doc_id: r for r in licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: r.families for i, r in got.items()} == {0: ["mit"], 1: [], 2: [], 3: [], 4: ["apache", "cc_by_nc"]}
    assert got[1].n_unknown == 1 and got[0].notices[0].paragraph == 1


def test_wrapped_and_foreign_licence_notices():
    model = licences.Classifier([prose(12, i) for i in range(200)])
    gpl = """ * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version."""
    lgpl = gpl.replace("program", "library").replace("General", "Lesser General")
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions
are met:"""
    for text, family in [(gpl, "gpl"), (lgpl, "lgpl"), (bsd, "bsd"), ("This work is in all. All rights\nreserved.", "all_rights_reserved"),
                         ("Alle Rechte vorbehalten.", "all_rights_reserved"), ("Tous droits réservés.", "all_rights_reserved"),
                         ("Publicado bajo la licencia MIT.", "mit"), ("Dieses Werk ist gemeinfrei.", "public_domain")]:
        found, unknown = model.notices(f"{prose(9, 1)}\n\n{text}\n\n{prose(9, 2)}")
        assert [(i, f) for i, f, _ in found] == [(2, family)] and unknown == 0, (text, found, unknown)
        assert [f for _, f, _ in model.notices(f"{prose(9, 1)}\n{text}\n{prose(9, 2)}")[0]] == [family], text
    assert model.notices("Er hat seine Lizenz verloren.\nAlle Rechte vorbehalten.")[1] == 1


def test_embeddings_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "TILE", 16)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 24))
    x = [(centres[i % 12] + rng.normal(size=24) * 0.12 * (i % 3)).tolist() for i in range(150)]
    x[5] = x[17]
    rows = [(i, v, i % 2) for i, v in enumerate(x)]
    odd = [(200, None, 1), (201, [0.0] * 24, 1), (202, [float("nan")] * 24, 1), (203, x[0], None), (204, [], 0), (205, [None, 1.0], 0)]
    got = {r.vec_id: r for r in embeddings.near_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    u = np.array(x) / np.linalg.norm(x, axis=1)[:, None]
    near = (u @ u.T >= 0.98) & (np.arange(150)[:, None] % 2 == np.arange(150) % 2)
    reach = np.linalg.matrix_power(near.astype(float), 150) > 0
    for i in range(150):
        assert (got[i].n_links, got[i].component_id) == (near[i].sum() - 1, np.flatnonzero(reach[i])[0]), i
    assert all(got[i].n_links == 0 and got[i].kept for i, _, _ in odd)


def test_empty_tables(docs, spark):
    none = docs.where("doc_id < 0")
    for f in (neardup.near_duplicates, passages.drop_repeated_passages, quality.judge, lines.drop_repeated_chunks, mixing.mix_sources,
              mixing.mixed_documents, pii.find_personal_data, licences.find_licences, tokens.encode):
        assert f(none).count() == 0, f
    assert embeddings.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
