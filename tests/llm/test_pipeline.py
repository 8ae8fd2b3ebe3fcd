"""The corpus pipeline keeps clean documents and drops the rest, stage by stage."""

from __future__ import annotations

import corpus_pipeline
from stratum.llm import jobs


def test_stages_take_effect(spark, sf001):
    docs = jobs.read(spark, sf001, "documents")
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, docs, sf001).checkpoint()
        assert kept.columns == docs.columns
        left = {r.doc_id for r in kept.select("doc_id").collect()}
        assert left < ids and len(left) > (0.3 if name == "source mix" else 0.8) * len(ids)
        docs, ids = kept, left


def test_run_returns_all_records(spark, sf0001):
    found = corpus_pipeline.run(spark, sf0001)
    assert found.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    rows = found.orderBy("start").collect()
    assert rows and all(b.start == a.start + a.n_tokens and b.doc_id >= a.doc_id for a, b in zip(rows, rows[1:]))
