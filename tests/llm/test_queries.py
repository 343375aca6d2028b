"""The corpus operators as applied to whole tables, on the small tables with nulls and repeated rows."""

from __future__ import annotations

import os
import zlib

import pytest

import corpus_pipeline
from keelstream.llm import queries


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "odd")


def table(spark, base, name):
    return spark.read.parquet(f"{base}/{name}.parquet")


def test_each_document_has_one_row(spark, base):
    ids = sorted(r.doc_id for r in table(spark, base, "documents").select("doc_id").collect())
    kept = queries.quality_of_documents(spark, base).collect()
    assert sorted(r.doc_id for r in kept) == ids and all(not (r.kept and r.base_failed) for r in kept)
    spans = queries.personal_data_spans(spark, base).collect()
    assert sorted(r.doc_id for r in spans) == ids
    for r in spans:
        kinds = [s.split(":")[0] for s in r.spans.split(",")]
        assert [kinds.count(k) for k in ("email", "ip", "card", "phone")] == [r.n_email, r.n_ip, r.n_card, r.n_phone]


def test_held_out_documents(spark, base):
    got = queries.predict_languages(spark, base).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in got) and any(r.held_out for r in got)


def test_vectors_queries(spark, base):
    whole = {r.vec_id for r in queries.compressed_embeddings(spark, base).collect()}
    white = queries.whitened_embeddings(spark, base).collect()
    assert {r.vec_id for r in white} == whole and {r.component for r in white} == {1, 2, 3, 4} and white[0].identity_error < 1e-4
    found = queries.nearest_embeddings(spark, base).collect()
    assert found and all(r.query_id % 20 == 0 and r.query_id != r.vec_id for r in found)


def test_pipeline_packs_what_its_stages_keep(spark, base):
    got = corpus_pipeline.run(spark, base).collect()
    assert {"doc_id", "sequence_id", "offset"} <= set(got[0].asDict())
    assert {r.doc_id for r in got} <= {r.doc_id for r in table(spark, base, "documents").select("doc_id").collect()}
    filled = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 4096
