"""Every stage of the corpus pipeline on odd rows, and its run over a table."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline

# Made-up documents. Column names clash with those that the operators use inside.
SCHEMA = "doc_id long, text string, lang string, n_chars long, score string, _print string, _n int, ids int, component_id long, n_bytes string"
LONG = " ".join(f"word{k}" for k in range(60))
TEXTS = [None, "", "the cat sat on the mat and looked at the moon", LONG, LONG, "12 34", "the river runs past the old mill every day"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "en" if t else None, len(t or ""), "s", "p", 1, 2, 3, "b") for k, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[2], (None, *rows[6][1:])], SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([("i", TEXTS[6])], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.mark.parametrize("name, kept", [
    ("language ID", {2, 3, 4, 6, None}), ("n-gram Jaccard join", {0, 1, 2, 3, 5, 6}), ("suffix-array dedup", {*range(7), None}),
    ("benchmark decontamination", {0, 1, 2, 3, 4, 5}), ("SentencePiece encoding", {*range(7), None})])
def test_stage(spark, docs, folder, name, kept):
    if name == "SentencePiece encoding" and not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    stage = dict(corpus_pipeline.STAGES)[name]
    found = stage(spark, docs, folder)
    rows = found.collect()
    assert {r.doc_id for r in rows} == kept or (name == "language ID" and {r.doc_id for r in rows} <= kept)
    same = [c for c in docs.columns if c not in ("text", "n_chars", "ids")]
    assert all((r.score, r._print, r._n, r.component_id, r.n_bytes) == ("s", "p", 1, 3, "b") for r in rows)
    assert [c for c in found.columns if c in same] == same and len(set(found.columns)) == len(docs.columns)
    if name == "suffix-array dedup":
        assert {r.doc_id: r.text for r in rows}[3] == "" and {r.doc_id: r.n_chars for r in rows}[3] == 0
    assert stage(spark, docs.limit(0), folder).count() == 0
