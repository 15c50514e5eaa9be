"""The text operators applied to the tables of a folder, each as ``job(spark, location)``.

Tokenizer files are looked up in the folder that the environment variable
``TOKENIZER_DIR`` names, unless a path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstats.llm import (
    decontamination, language, line_dedup, mixing, near_duplicates, nearest_vectors, packing, quality, sequence_model, token_counts, toxicity,
)

CONTEXT_TOKENS = 4096
# Weights at the start, middle and end of training, dealt to the sources in turn: they come to 5, 2 and 1.
MIX_SCHEDULES = [[6, 5, 4], [2, 2, 2], [0.5, 1, 1.5]]


def table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def deduplicated_lines(spark: SparkSession, location: str) -> DataFrame:
    """Per document, how many lines it had and lost, and a checksum of the text left."""
    docs = line_dedup.drop_repeated_lines(table(spark, location, "documents"))
    return docs.select("doc_id", "kept_lines.n_lines", "kept_lines.n_dropped",
                       F.sha2(F.col("kept_lines.text").cast("binary"), 256).alias("kept_sha256"))


def benchmark_overlap(spark: SparkSession, location: str) -> DataFrame:
    """Per document, the words found in benchmark windows, and whether that makes it contaminated."""
    hits = decontamination.benchmark_hits(table(spark, location, "documents"), table(spark, location, "benchmark"))
    listed = F.concat_ws(",", "item_ids").cast("binary")
    return hits.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                       F.sha2(listed, 256).alias("items_sha256"), decontamination.is_contaminated().alias("contaminated"))


def near_duplicate_classes(spark: SparkSession, location: str) -> DataFrame:
    """Each document with the class of near-duplicates it belongs to."""
    return near_duplicates.group_near_duplicates(table(spark, location, "documents"))


def document_token_counts(spark: SparkSession, location: str, model_path: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4096 tokens."""
    counts = token_counts.count_tokens(table(spark, location, "documents"), model_path or tokenizer_file("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def nearest_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all vectors."""
    return nearest_vectors.nearest_neighbours(table(spark, location, "embeddings"), F.col("vec_id") % 100 == 0)


def document_toxicity(spark: SparkSession, location: str) -> DataFrame:
    """How likely each document is toxic, learnt from the labelled ones."""
    return toxicity.score_toxicity(table(spark, location, "documents"), table(spark, location, "labels"))


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """The language of every document, judged by its text."""
    return language.identify_language(table(spark, location, "documents"))


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """The quality of every document, judged by its text, its source and the section it was found in."""
    return quality.score_quality(*(table(spark, location, name) for name in ("documents", "labels", "document_url")))


def sequence_scores(spark: SparkSession, location: str) -> DataFrame:
    """The log-probability of every document under a hidden Markov model of the corpus."""
    return sequence_model.score_sequences(table(spark, location, "documents"))


def packed_sequences(spark: SparkSession, location: str, tokenizer_path: str | None = None) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, location, "documents"), tokenizer_path or tokenizer_file("word_bpe_49k.json"))


def mixed_sources(spark: SparkSession, location: str) -> DataFrame:
    """How many words a mix of all sources takes of each document, in training order."""
    mixed = mixing.mix_documents(table(spark, location, "documents"), MIX_SCHEDULES)
    taken = F.aggregate("uses", F.lit(0).cast("long"), lambda total, use: total + use["words"])
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", taken.alias("taken"))
