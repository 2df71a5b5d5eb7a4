"""Prepare a training corpus: filter, deduplicate, decontaminate, mix and tokenize.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, folder)``, where ``docs``
has the columns of the ``documents`` table and ``folder`` holds the tables that a stage
consults, and works on all that the stage before it kept.  All but the last return
documents; the last returns the packed token ids' digests.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.contamination import contamination, is_contaminated
from basketry.llm.mixing import mixed, word_count
from basketry.llm.quality import weighed
from basketry.llm.queries import read, tokenizer_path
from basketry.llm.simhash import simhash_groups
from basketry.llm.storage import new_folder, stored
from basketry.llm.token_files import token_digests

#: Importance weight below which a document is clearly unlike good text.
LEAST_WEIGHT = 0.05
#: Most bytes that Spark hands to Python at once.  Each task holds a batch several times over, in the JVM and in Python.
BATCH_BYTES = 4 << 20

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """Let the session hand texts to Python in batches of ``BATCH_BYTES``, also when the result is read later."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
        return stage(spark, docs, folder)

    return run_stage


@in_small_batches
def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that are clearly unlike good text; none goes by chance."""
    return weighed(docs, read(spark, folder, "labels")).where(F.exp("log_weight") >= LEAST_WEIGHT).select("doc.*")


@in_small_batches
def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each SimHash group.

    Rows are told apart by id and text, so repeated or missing ids lose no text.  Rows
    equal in both stay or go together.
    """
    key = F.struct("doc_id", F.xxhash64("text"))
    copies = simhash_groups(docs.select(key.alias("key"), "text"), shingle_words=3, max_bits=2, id_column="key").where(
        "key != component_id").select("key").distinct()
    return docs.join(copies, key == copies["key"], "left_anti")


@in_small_batches
def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    return contamination(docs, read(spark, folder, "benchmark")).where(~is_contaminated()).select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    sized = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), "doc_id", "source",
                        word_count(docs["text"]).alias("size"))
    return mixed(sized).select("doc.row", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("row.*")


@in_small_batches
def pack_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the mixture as bit-packed token ids and digest what the files hold; ``folder`` is where they are."""
    files = new_folder(spark, "token-files")
    return token_digests(docs, tokenizer_path(), folder=files).withColumn("folder", F.lit(files))


STAGES = [
    ("quality filter", keep_good),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
    ("token files", pack_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder``, storing what each one keeps."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
