"""From raw documents to packed training sequences.

Poor texts and texts that look like no known language go, one document of each group of near copies
stays, secrets are blanked out, and what is left is packed. Each stage is written and read again,
so a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab.functions.joins import bounded_broadcast
from factorlab.llm import language, packing, quality, secret_scan, simhash
from factorlab.session import fresh_dir


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, learned from ``labels``, scores well enough."""
    return quality.keep_good(docs, quality.fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told."""
    return language.keep_identified(docs, language.fit_languages(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; of repeated rows, one."""
    groups = simhash.simhash_groups(docs).checkpoint()
    copies = bounded_broadcast(groups.where("doc_id != component_id").select("doc_id").distinct())
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    repeated = bounded_broadcast(groups.groupBy("doc_id").count().where("count > 1").select("doc_id"))
    once = kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once)


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with each secret replaced and ``n_chars``, if there, brought up to date."""
    clean = secret_scan.redact_secrets(docs)
    return clean.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.packed_pieces(docs)


STAGES = [
    ("quality", drop_poor_texts),
    ("language", drop_unknown_languages),
    ("near_duplicates", keep_one_of_each),
    ("secrets", blank_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
