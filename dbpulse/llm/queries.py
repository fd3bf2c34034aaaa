"""Corpus operators run over a folder of corpus tables.

Each function takes a Spark session and the folder that holds the tables
(``<name>.parquet``) and returns one row per document, page, query or match,
with ids and digests rather than whole texts where those are enough.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dbpulse.llm import (alignment, byte_pairs, contamination, licenses, line_dedup, main_text, mixing, quality,
                         sharding, simhash, url_rules, vector_search, whitening)
from dbpulse.llm.tables import saved


#: Rules on hosts and paths; the longest that fits an address decides.
URL_RULES = (
    url_rules.host_rule("net/", "block"), url_rules.host_rule("example.net/en/", "allow"),
    url_rules.host_rule("example.com/de/", "block"), url_rules.host_rule("org/fr/", "allow"),
)


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def mix_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix at weights 5, 2, 1 takes of every document, with its source's size and target."""
    units = mixing.copy_numbers(_table(spark, base_dir, "documents"), weights=(5, 2, 1), most=3.0)
    rows = units.withColumn("repeat", F.explode(F.sequence(F.lit(1), F.col("repeats").cast("int"))))
    return rows.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                       "source", "copies")


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and slot of every document, in 40 shards of nearly equal bytes."""
    rows = sharding.shard_rows(_table(spark, base_dir, "documents"), shards=40)
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document, over 3-word shingles and 3 bits."""
    groups = simhash.near_duplicate_groups(_table(spark, base_dir, "documents"), words=3, max_bits=3)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         "component_id")


def judge_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's address."""
    return url_rules.judged(_table(spark, base_dir, "pages"), URL_RULES)


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 highest inner products of every vector whose id is divisible by 20, against all others."""
    vectors = _table(spark, base_dir, "embeddings").select(
        F.col("vec_id").cast("long"), vector_search.grid_vector(F.col("embedding"), scale=64).alias("vector"))
    return vector_search.nearest(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every benchmark item that a document holds with at most a fifth of its words edited."""
    docs = _table(spark, base_dir, "documents")
    return contamination.passages(docs, _table(spark, base_dir, "benchmark"), similarity=0.8)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for measuring: one in five, by a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def score_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels that aren't held out."""
    docs, labels = _table(spark, base_dir, "documents"), _table(spark, base_dir, "labels")
    score = quality.quality_scorer(docs, labels.where(~held_out(F.col("doc_id"))))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text")).alias("score")).select(
        "*", (F.col("score") >= quality.ACCEPTED).cast("int").alias("predicted"))


def main_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page, with its length in code points."""
    extract = main_text.main_text_extractor(spark)
    pages = _table(spark, base_dir, "pages").select("page_id", "url", extract(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices in all documents, with family and place."""
    return licenses.notices(_table(spark, base_dir, "documents"))


def dedup_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line that repeats an earlier one, and where that one is; one character in ten may be edited, at most two."""
    return line_dedup.repeated_lines(_table(spark, base_dir, "documents"), max_edits=2, per_edit=10)


def whiten_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding on the first 32 whitened components, with its distance from the mean.

    deviation is null where it doesn't fit a long.
    """
    vectors = _table(spark, base_dir, "embeddings").select("vec_id", whitening.grid_vector(F.col("embedding")).alias("vector"))
    model = whitening.fit(vectors, most=32)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    rows = saved(whitening.transform(vectors, model).drop("vector"), "whitened")
    parts = F.array(*[F.lit(float(part)) for part in model.explained])
    return rows.select("vec_id", F.expr("try_cast(deviation as long)").alias("deviation"),
                       F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.element_at(parts, F.col("place") + 1).alias("explained"),
        F.lit(whitening.identity_error(rows)).alias("identity_error"))


def tokenize_documents(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of what they decode to.

    ``tokenizers`` is the folder of vocabulary files, by default the one that TOKENIZER_DIR names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    tokenizer = byte_pairs.Tokenizer(spark, os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))
    rows = _table(spark, base_dir, "documents").select(
        "doc_id", tokenizer.round_trip(F.coalesce(F.col("text"), F.lit(""))).alias("tokens"))
    return rows.select("doc_id", F.size("tokens.ids").cast("long").alias("n_tokens"),
                       F.sha2(F.concat_ws(",", F.col("tokens.ids").cast("array<string>")), 256).alias("ids_sha256"),
                       F.sha2("tokens.decoded", 256).alias("decoded_sha256"))


def align_tokenizers(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how usual its links are in the corpus.

    ``tokenizers`` is the folder of vocabulary files, by default the one that TOKENIZER_DIR names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    rows = alignment.aligned(_table(spark, base_dir, "documents").select("doc_id", "text"),
                             os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.size("links") > 0, F.sha2("groups", 256)).otherwise("")
    return alignment.link_strength(rows.select(
        "doc_id", F.col("n_left").alias("n_a"), F.col("n_right").alias("n_b"), F.size("links").cast("long").alias("n_groups"),
        digest.alias("groups_sha256"), "links")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
