"""Quality filtering by importance resampling.

Two generative models of hashed words and word-shape n-grams are counted: one over texts
labelled good, one over all texts.  The log ratio of the two, summed over a text,
is its importance weight.  Adding Gumbel noise to the log weights and taking the
largest k draws k documents without replacement in proportion to the weights.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.storage import stored

#: Buckets are the highest 16 bits of a hash.
BUCKETS = 1 << 16
#: Counts by which both models lean towards each other, so that rare buckets say little.
PRIOR = 500.0
#: Most labelled rows that the model of good text is counted on.
LABELLED_ROWS = 50_000

#: Letters, digits and other bytes of a word become a, A and 0; punctuation stays.
_SHAPE = bytes(97 if b > 127 or 97 <= b <= 122 else 65 if 65 <= b <= 90 else 48 if 48 <= b <= 57 else b
               for b in range(256))
_RUN = re.compile(rb"(.)\1+", re.DOTALL)
_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9))


class _WordHashes(dict):
    """Hashes of a word in lower case and of its shape, remembered for the next text."""

    def __missing__(self, word: bytes) -> bytes:
        if len(self) > 100_000:
            self.clear()
        found = self[word] = (xxhash.xxh3_64_digest(word.lower())
                              + xxhash.xxh3_64_digest(_RUN.sub(rb"\1", word.translate(_SHAPE)), seed=1))
        return found


_hashes = _WordHashes()


def _forget() -> None:
    """Free the memory of a worker that may go on to other work."""
    _hashes.clear()
    pa.system_memory_pool().release_unused()


def features(text: bytes | None) -> np.ndarray:
    """Buckets of a text's words, and of its runs of one to three word shapes.

    The shape of "Hello!!" is "Aa!".  A word equal to the one before it has a shape of its own.
    """
    words = (text or b"").split()
    if not words:
        return np.empty(0, np.int64)
    known = np.frombuffer(b"".join([_hashes[word] for word in words]), np.uint64).reshape(-1, 2)
    word, one = known[:, 0], known[:, 1].copy()
    one[1:][word[1:] == word[:-1]] = _MIX[0]
    two = one[:-1] * _MIX[0] + one[1:]
    three = two[:-1] * _MIX[1] + one[2:]
    return (np.concatenate([word, one, two, three]) >> np.uint64(48)).astype(np.int64)


def log_weight(found: np.ndarray, counts: np.ndarray, labelled_good: bool) -> float:
    """Log importance weight of a text with features ``found``.

    ``counts`` has a row for good and one for all text.  The text's own features are taken
    out of both first: words that stand nowhere else say nothing for or against it.
    """
    bucket, own = np.unique(found, return_counts=True)
    good, every = counts[0, bucket] - own * labelled_good, counts[1, bucket] - own
    scale = counts[1].sum() / max(1, counts[0].sum())
    return float(own @ np.log((good * scale + PRIOR) / (every + PRIOR)))


def good_ids(labels: DataFrame, id_column: str) -> DataFrame:
    """Ids ``labelled`` good, each once; contradictory labels count as bad."""
    return (labels.groupBy(id_column).agg(F.min("quality").alias("quality")).where("quality = 1")
            .select(F.col(id_column).alias("labelled")))


def marked_good(docs: DataFrame, labels: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Rows of ``docs`` as a struct ``doc``, their ``text`` as bytes, and whether they are labelled ``good``.

    At most ``LABELLED_ROWS`` ids, chosen by hash, are marked, so that they can be broadcast.
    """
    good = good_ids(labels, id_column).orderBy(F.xxhash64("labelled"), "labelled").limit(LABELLED_ROWS)
    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"),
                       F.col(text_column).cast("binary").alias("text"), F.col(id_column).alias("id")).join(
        F.broadcast(good), F.col("id") == F.col("labelled"), "left").select(
        "doc", "text", F.col("labelled").isNotNull().alias("good"))


def _feature_counts(marked: DataFrame) -> np.ndarray:
    """Features per bucket of the good texts and of all texts; every row is counted."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                found: tuple[list, list] = ([], [])
                for is_good, text in zip(part.column(0).to_pylist(), part.column(1)):
                    found[is_good].append(features(text.as_py()))
                for k in (0, 1):
                    if found[k]:
                        totals[k] += np.bincount(np.concatenate(found[k]), minlength=BUCKETS)
        _forget()
        held = np.flatnonzero(totals.sum(0))
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(totals[1][held]), pa.array(totals[:, held].sum(0))],
                                         ["bucket", "good", "every"])

    sums = (marked.select("good", "text").mapInArrow(count, "bucket long, good long, every long")
            .groupBy("bucket").agg(F.sum("good"), F.sum("every")).collect())
    counts = np.zeros((2, BUCKETS))
    for bucket, good, every in sums:
        counts[:, bucket] = good, every
    return counts


def _threshold(keys: DataFrame, k: int) -> float:
    """The k-th largest ``key``, found by counting rows in ever narrower bins."""
    low, high = keys.agg(F.min("key"), F.max("key")).first()
    above = 0
    while True:
        inside = keys.where(F.col("key").between(low, high))
        width = (high - low) / 1000
        if not width > 1e-12 * max(1.0, abs(low), abs(high)):
            return low
        bins = inside.groupBy(F.floor((F.col("key") - F.lit(low)) / F.lit(width)).alias("bin")).agg(
            F.count(F.lit(1)), F.min("key"), F.max("key")).collect()
        for _, n, least, most in sorted(bins, reverse=True):
            if above + n >= k:
                low, high = least, most
                break
            above += n
        if above + n == k:
            return low


def weighed(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How much every document resembles the good ones: ``doc``, a struct of all its columns, and ``log_weight``.

    ``labels`` has ``id_column`` and ``quality``, 1 for good; contradictory labels count as
    bad.  At most ``LABELLED_ROWS`` of the good ones, chosen by a hash of their ids, are used
    to fit; the other model counts all of ``docs``.  Without good labels all weights are 1,
    as are those of null, empty and blank texts, which have no features.
    """
    marked = marked_good(docs, labels, id_column, text_column)
    counts = docs.sparkSession.sparkContext.broadcast(_feature_counts(marked))

    @F.arrow_udf("double")
    def weigh(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        known = counts.value[0].any()
        for texts, good in batches:
            yield pa.array([log_weight(features(text.as_py()), counts.value, is_good.as_py())
                            for text, is_good in zip(texts, good)] if known else np.zeros(len(texts)), pa.float64())
        _forget()

    return marked.select("doc", weigh("text", "good").alias("log_weight"))


def drawn(weights: DataFrame, sample_size: int | None = None, id_column: str = "doc_id") -> DataFrame:
    """Draw documents of :func:`weighed` without replacement: its columns, and ``kept``.

    By default as many are drawn as resemble good text: the sum of the weights, each
    counted as 1 at most.  The Gumbel noise comes from a hash of the id, so reruns agree,
    and rows equal in id and text are kept or dropped together.
    """
    uniform = (F.pmod(F.xxhash64(F.lit("draw"), F.col(f"doc.{id_column}")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    keyed = stored(weights.withColumn("key", F.col("log_weight") - F.log(-F.log(uniform))), "weighed-documents")
    n, alike = keyed.agg(F.count(F.lit(1)), F.sum(F.exp(F.least("log_weight", F.lit(0.0))))).first()
    k = min(n, round(alike or 0) if sample_size is None else sample_size)
    kept = F.col("key") >= _threshold(keyed.select("key"), k) if k > 0 else F.lit(False)
    return keyed.select("doc", "log_weight", kept.alias("kept"))


def resampled(docs: DataFrame, labels: DataFrame, sample_size: int | None = None, id_column: str = "doc_id",
              text_column: str = "text") -> DataFrame:
    """Weigh every document by how much it resembles the good ones, and draw a sample.

    Returns ``doc``, a struct of all columns of a row of ``docs`` (so no name can clash),
    ``log_weight`` and ``kept``; see :func:`weighed` and :func:`drawn`.  An empty table
    gives an empty result.
    """
    return drawn(weighed(docs, labels, id_column, text_column), sample_size, id_column)


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Importance weight of every document, and whether the sample keeps it."""
    weights = weighed(docs, labels).select(F.struct("doc.doc_id").alias("doc"), "log_weight")
    return drawn(weights).select("doc.doc_id", "log_weight", "kept")
