"""Each stage of the corpus pipeline over odd rows, with columns named like those that stages add."""

from __future__ import annotations

import corpus_pipeline as p
import pytest
from pyspark.sql import functions as F

OWN = {"score": "own score", "lang_pred": "own language", "kept_spans": "own spans", "words_removed": "own words", "n_chars": 5}


@pytest.fixture(scope="module")
def docs(odd_docs):
    return odd_docs.withColumns({name: F.lit(value) for name, value in OWN.items()})


def _run(spark, docs, stage):
    out = stage(spark, docs, "")
    assert out.columns == docs.columns
    rows = out.collect()
    assert all(row[name] == value for row in rows for name, value in OWN.items() if name != "n_chars")
    return rows


def _ids(rows):
    return sorted(row.doc_id for row in rows if row.doc_id is not None)


def test_language_keeps_clean_documents(spark, docs):
    rows = _run(spark, docs, p.keep_known_languages)
    assert _ids(rows) == _ids(docs.where(r"text RLIKE '\\p{L}'").collect())
    assert len(rows) == docs.where(r"text RLIKE '\\p{L}'").count()


def test_one_of_each_group_stays(spark, docs):
    rows = _run(spark, docs, p.keep_one_of_each_group)
    assert _ids(rows) == [i for i in range(12)] + [20, 21, 22, 23, 28, 29, 30]  # 24 to 27 repeat others


def test_repeated_passages_go(spark, docs):
    rows = _run(spark, docs, p.cut_repeated_passages)
    left = {row.doc_id: row for row in rows}
    assert not {20, 21, 22, 25, 26} & set(left) and {0, 3, 28, 29} <= set(left)
    assert all(row.n_chars == len(row.text) for row in rows)


def test_mixed_documents_have_their_columns(spark, docs):
    rows = _run(spark, docs, p.mix_to_weights)
    assert rows and all(row.text.strip() and row.n_chars == len(row.text) for row in rows)


def test_packing_takes_every_document(spark, docs):
    pieces = p.pack_sequences(spark, docs, "").groupBy("doc_id", "doc_tokens").agg(F.sum("length").alias("n")).collect()
    assert {row.doc_id for row in pieces} == {row.doc_id for row in docs.collect()}
    assert all(row.n % row.doc_tokens == 0 for row in pieces)


def test_stages_without_documents(spark, docs):
    none = docs.limit(0)
    for _, stage in p.STAGES:
        assert stage(spark, none, "").count() == 0
