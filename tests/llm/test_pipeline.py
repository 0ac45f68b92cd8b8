"""The corpus pipeline from documents to token ids, over made-up texts."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tabprep.llm import tokens

SYLLABLES = "ka lo mi ne ru sa ti vo ze bu da fi".split()


def page(seed, lines=12):
    """A text of some lines of ten words each."""
    rng = np.random.default_rng(seed)
    word = lambda: "".join(rng.choice(SYLLABLES, rng.integers(1, 5)))
    return "\n".join(" ".join(word() for _ in range(10)) for _ in range(lines))


@pytest.fixture(scope="module")
def found(spark, tmp_path_factory):
    texts = {i: page(i) for i in range(60)}
    texts |= {100 + i: texts[i] for i in range(5)}
    # Near copies: the same words in one line, but for the last one.
    texts |= {110 + i: texts[i + 10].replace("\n", " ").rsplit(" ", 1)[0] + " other" for i in range(5)}
    texts |= {120: "too short", 121: "", 122: None, 123: "again and again " * 60}
    rows = [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in texts.items()]
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    return texts, corpus_pipeline.run(spark, folder)


def test_copies_and_junk_go_and_clean_documents_stay(found):
    texts, ids = found
    kept = {r.doc_id for r in ids.select("doc_id").collect()}
    assert not kept & {120, 121, 122, 123}
    for first, copy in [(i, 100 + i) for i in range(5)] + [(10 + i, 110 + i) for i in range(5)]:
        assert not {first, copy} <= kept, (first, copy)
    # The mix takes one and a half times all words, so sources within their share lose nothing.
    assert len([i for i in kept if i < 60]) >= 50


def test_ids_decode_to_the_documents(found):
    texts, ids = found
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = tokens.decode(ids.where(F.col("doc_id") < 60), file).collect()
    assert rows and all(r.text == texts[r.doc_id] for r in rows)
