"""Each stage of the corpus pipeline on its own, on made-up documents with nulls, repeated rows and empty tables."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(k, text, "aa", source, len(text or "")) for k, text, source in rows], SCHEMA)


def prose(n, seed):
    return " ".join(np.random.default_rng(seed).choice("tuku manok ola pireko usta moki selan dorit".split(), n))


def test_one_document_of_each_group_stays(spark):
    text = prose(400, 1)
    docs = documents(spark, [(7, text, "s"), (3, text + " end", "s"), (3, text + " end", "s"), (9, prose(400, 2), None), (9, prose(400, 2), None)])
    got = corpus_pipeline.without_near_duplicates(spark, docs, "")
    assert got.columns == docs.columns and sorted(r.doc_id for r in got.collect()) == [3, 9]


def test_personal_data_is_replaced_and_the_rest_stays(spark):
    """The address is made up for the test."""
    clean = prose(50, 3)
    docs = documents(spark, [(1, f"{clean} jo@example.org {clean}", "s"), (2, clean, None), (3, None, "s"), (4, "", "s")])
    got = {r.doc_id: r for r in corpus_pipeline.without_personal_data(spark, docs, "").collect()}
    assert len(got) == 4 and "jo@example.org" not in got[1].text and got[1].text.startswith(clean) and got[1].text.endswith(clean)
    assert got[2].text == clean and all(r.n_chars == len(r.text) for r in got.values() if r.text is not None)


def test_every_source_is_in_the_mix(spark):
    docs = documents(spark, [(k, prose(20, k), "ab"[k % 5 == 0]) for k in range(300)] + [(900, None, None)])
    got = corpus_pipeline.mixed_by_source(spark, docs, "")
    words = {r.source: r.words for r in got.selectExpr("source", "size(split(text, ' ')) as words").groupBy("source").sum("words").toDF("source", "words").collect()}
    assert got.columns == docs.columns and words["b"] == pytest.approx(3 * 60 * 20, rel=0.05) and words["a"] == pytest.approx(6000 - 3600, rel=0.05)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_empty_tables_stay_empty(spark, stage):
    assert stage(spark, documents(spark, []), "").count() == 0
