"""The corpus jobs over a data folder: each takes ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import (bpe, contamination, embeddings, mixing, passages, quality, scoring, simhash, target_sampling,
                          token_files, warc)
from basketry.llm.storage import new_folder
from basketry.plans.tables import table_path


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as bit-packed token ids and digest what the files hold; ``folder`` is where they are."""
    files = new_folder(spark, "token-files")
    return token_files.token_digests(read(spark, folder, "documents"), tokenizer_path(), folder=files).withColumn("folder", F.lit(files))


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and name the group of near copies that it belongs to."""
    return simhash.fingerprint_report(read(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Find the benchmark passages that each document holds."""
    return contamination.contamination_report(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words to take from each document so that sources meet their target weights."""
    return mixing.mixture_report(read(spark, folder, "documents"))


def quality_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """Weigh every document against the labelled good ones and draw those to keep."""
    return quality.quality_report(read(spark, folder, "documents"), read(spark, folder, "labels"))


def revisit_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, repeated ones as revisits, and tell how each was stored."""
    return warc.archive_report(read(spark, folder, "pages"))


def cross_entropy_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by how much better a model of good text predicts it."""
    return scoring.scoring_report(read(spark, folder, "documents"), read(spark, folder, "labels"))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Link all vectors that point almost the same way and choose one of each group."""
    return embeddings.embedding_report(read(spark, folder, "embeddings"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Cut every passage of 200 bytes or more that also stands elsewhere out of all documents."""
    return passages.passage_report(read(spark, folder, "documents"))


def target_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a twentieth of the documents, those that most resemble the benchmark's texts."""
    return target_sampling.sampling_report(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents, decode the ids again, and digest both."""
    return bpe.round_trip_report(read(spark, folder, "documents"), tokenizer_path())
