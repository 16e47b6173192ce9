"""The pipeline's filters decide on each text, whatever its doc_id."""

from __future__ import annotations

import tempfile

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _words(name: str, count: int = 40) -> str:
    return " ".join(f"{name}{i}" for i in range(count))


def _kept(docs):
    return sorted((tuple(r) for r in docs.select("doc_id", "text").collect()), key=repr)


def test_missing_and_shared_ids_keep_their_texts(spark, data_root):
    rows = [(None, _words("a")), (None, _words("b")), (5, _words("c")), (5, _words("d")), (7, _words("c")), (None, _words("d"))]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], SCHEMA)
    once = sorted(rows[:4], key=repr)
    assert _kept(corpus_pipeline.keep_one_of_each_group(spark, docs, "")) == once

    folder = tempfile.mkdtemp(prefix="rebuy-pipeline-", dir="/tmp")
    items = spark.createDataFrame([(1, _words("a", 30)), (2, _words("c", 30))], "item_id long, text string")
    items.write.parquet(f"{folder}/benchmark.parquet")
    assert _kept(corpus_pipeline.drop_leaked_benchmarks(spark, docs, folder)) == sorted([rows[1], rows[3], rows[5]], key=repr)

    sample = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").filter("lang is not null and n_chars > 200").select(docs.columns)
    ids = "case when doc_id % 3 = 0 then null when doc_id % 3 = 1 then 1 else doc_id end"
    changed = sample.selectExpr(f"{ids} as doc_id", "text", "lang", "source", "n_chars")
    known = corpus_pipeline.keep_known_languages(spark, sample.unionByName(changed), "")
    texts = [r["text"] for r in known.collect()]
    assert len(texts) == 2 * sample.count()
