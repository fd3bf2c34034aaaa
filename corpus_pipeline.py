"""Cleaning and packing of a text corpus, from raw documents to balanced shards.

Each stage takes (spark, docs, folder of tables) and returns documents; its
result is written as Parquet and read back as the next stage's input, so a
failed run goes on from the last table written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dbpulse.llm import contamination, mixing, quality, sharding, simhash
from dbpulse.llm.queries import held_out
from dbpulse.llm.tables import saved


def accept_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that labelled neighbours vote down."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    score = quality.quality_scorer(docs, labels)
    return docs.where(score(F.col("text")) >= quality.ACCEPTED)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one_per_group(docs, words=3, max_bits=3)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a near copy of a benchmark item."""
    return contamination.without_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), similarity=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take and repeat documents so that sources reach their target weights."""
    return mixing.mixed(docs, weights=(5, 2, 1), most=3.0)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard of each document, 40 shards of nearly equal bytes."""
    return sharding.sharded(docs, shards=40)


STAGES = [
    ("quality classifier", accept_quality),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
