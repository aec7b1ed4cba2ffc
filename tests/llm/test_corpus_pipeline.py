"""Every stage of the corpus pipeline, and all in a row, over made-up documents with odd rows and columns."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

STAGES = dict(corpus_pipeline.STAGES)
EXTRA = ["kept", "n_words", "n_lines", "own_id", "count", "copies", "size", "component_id", "c0"]


@pytest.fixture(scope="module")
def docs(spark):
    text = lambda i: " ".join(f"word{(i * 7 + k * (i % 5 + 1)) % 97}x{i}" for k in range(40 + i % 9))
    line = "this line is shared by many of the documents"
    rows = [(i, text(i) + (f"\n{line}" if i % 3 == 0 else ""), "en", None if i % 4 == 0 else f"s{i % 3}") for i in range(60)]
    rows += [(100, text(3), "en", "s1"), (7, text(7), "en", "s1"), (7, text(8), "en", "s1"), (None, text(9), None, None), (None, None, None, "s0"), (101, "", None, None), (102, "# # #", "en", "s0")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("n_chars", F.length("text").cast("long"))
    return table.select("*", *[F.concat(F.lit(f"{c} of "), F.coalesce(F.col("doc_id").cast("string"), F.lit("none"))).alias(c) for c in EXTRA])


@pytest.mark.parametrize("name", [n for n, _ in corpus_pipeline.STAGES[:-1]])
def test_stages_keep_every_column(spark, docs, name):
    done = STAGES[name](spark, docs, "")
    assert done.columns == docs.columns
    rows = done.collect()
    assert rows and STAGES[name](spark, docs.limit(0), "").isEmpty()
    for r in rows:
        assert [r[c] for c in EXTRA] == [f"{c} of {'none' if r.doc_id is None else r.doc_id}" for c in EXTRA]
        assert r.n_chars == (None if r.text is None else len(r.text))


def test_what_stages_take_out(spark, docs):
    texts = lambda name: sorted((r.text or "" for r in STAGES[name](spark, docs, "").collect()))
    assert "" not in texts("quality rules") and "# # #" not in texts("quality rules")
    assert sum("this line" in t for t in texts("line dedup")) == 1
    left = texts("near-duplicates")
    assert len([t for t in left if t]) == len({t for t in left if t}) and len(left) < docs.count()


def test_run_ends_in_token_ids(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    done = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {"doc_id", "source", "n_tokens", "token_ids"} == set(done[0].asDict()) and os.environ["TOKENIZER_DIR"]
    assert all(r.n_tokens == len(r.token_ids) > 0 for r in done) and {r.doc_id for r in done} <= {r.doc_id for r in docs.collect()}
