"""Prepare a corpus for training: filter, deduplicate, decontaminate, redact and pack it.

Each stage reads what the one before it kept, from Parquet.  All but the last return the
columns of ``documents``.  Filters decide on each text by itself: documents without a
doc_id and different texts under one doc_id are kept or dropped like all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.llm.corpus import corpus_table, documents, stored
from rebuy.llm.decontamination import find_leaks
from rebuy.llm.language import UNKNOWN, identify_languages, trained_network
from rebuy.llm.near_duplicates import near_duplicates
from rebuy.llm.packing import packed_sequences
from rebuy.llm.private_data import learn_private_data, redact_private_data


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``key`` that only rows with the same doc_id and text share."""
    return docs.withColumn("key", F.xxhash64("doc_id", "text"))


def _by_key(docs: DataFrame) -> DataFrame:
    """The texts of ``docs`` with their keys as doc_id."""
    return _keyed(docs).select(F.col("key").alias("doc_id"), "text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop documents without any language; fill in a missing ``lang``."""
    found = identify_languages(_by_key(docs), trained_network(docs)).filter(F.col("lang_pred") != UNKNOWN)
    found = found.select(F.col("doc_id").alias("key"), "lang_pred").dropDuplicates(["key"])
    kept = _keyed(docs).join(found, "key").withColumn("lang", F.coalesce("lang", "lang_pred"))
    return kept.select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group; one without an id only if none has one."""
    groups = near_duplicates(_by_key(docs)).select(F.col("doc_id").alias("key"), "component_id").distinct()
    ids = _keyed(docs).select("key", "doc_id").distinct()
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    first = groups.join(ids, "key").groupBy("component_id").agg(F.min(order)["key"].alias("key"))
    return _keyed(docs).join(first, "key", "left_semi").dropDuplicates(["key"]).select(docs.columns)


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = find_leaks(_by_key(docs), corpus_table(spark, corpus_dir, "benchmark"))
    leaked = leaks.select(F.col("doc_id").alias("key")).distinct()
    return _keyed(docs).join(leaked, "key", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return redact_private_data(docs, learn_private_data(docs)).withColumn("n_chars", F.length("text").cast("long"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return packed_sequences(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_leaked_benchmarks),
    ("private_data", redact_personal_data),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = documents(spark, corpus_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, corpus_dir), f"corpus-{name}")
    return docs
