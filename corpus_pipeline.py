"""Prepare the documents table for training: filter, de-duplicate, decontaminate, mix, shard.

Each stage takes the documents that the one before it kept and decides what goes on;
its output is written as Parquet and read again. All stages but the last return the
columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.decontamination import find_benchmark_items
from tradelens.llm.mixing import mix_sources, ticket
from tradelens.llm.near_duplicates import near_duplicates
from tradelens.llm.quality import THRESHOLD, fit_quality, score_quality
from tradelens.llm.sharding import assign_shards
from tradelens.llm.tables import corpus_table
from tradelens.session import job_output

SHARDS = 16


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = corpus_table(spark, sf_dir, "labels").withColumnRenamed("quality", "label")
    scored = score_quality(docs, fit_quality(docs, labels), docs.columns, "_quality")
    return scored.where(F.col("_quality") >= THRESHOLD).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest identifier of each near-duplicate component, once."""
    repeats = near_duplicates(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(repeats, "doc_id", "left_anti").select(docs.columns).dropDuplicates(["doc_id", "text"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = find_benchmark_items(docs, corpus_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights."""
    copies = mix_sources(docs).where("copies > 0").select(F.col("ticket").alias("_ticket"), F.explode(F.sequence(F.lit(1), "copies")).alias("_copy"))
    return docs.withColumn("_own", ticket()).join(copies, F.col("_own") == F.col("_ticket")).select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle the documents into shards of equal row counts."""
    return assign_shards(docs, SHARDS, ["doc_id"])


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; their outputs stay in the session's shared folder."""
    docs = corpus_table(spark, sf_dir, "documents")
    out = job_output(spark, "corpus_pipeline", sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.mode("overwrite").parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
