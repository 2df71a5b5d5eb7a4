"""Draw the documents that most resemble a set of target texts.

Words are found by an untrained tokenizer, a regular-expression split over text in lower
case.  Every run of one to three words is a feature, hashed to a bucket by its CRC-32.
A bucket that target texts fill more than documents do counts for a document, one that
they fill less counts against it.  Gumbel noise on the sums makes taking the largest a
draw without replacement.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from basketry.llm.storage import stored
from basketry.operators.kmeans import global_positions

BUCKETS = 10_000
LONGEST_RUN = 3

#: Words are runs of letters a-z, digits and everything beyond ASCII.
_WORDS = Split(Regex(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "removed", invert=True)
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def word_runs(text: bytes | None) -> np.ndarray:
    """Buckets of all runs of one, then two, then three words of a UTF-8 text."""
    # One character per byte, so that offsets count bytes; no word ends within a character.
    found = _WORDS.pre_tokenize_str((text or b"").translate(_LOWER).decode("latin-1"))
    joined = " ".join([word for word, _ in found]).encode("latin-1")
    starts = list(accumulate([end - start + 1 for _, (start, end) in found], initial=0))
    return (np.array([crc32(joined[start:after - 1]) for run in range(1, LONGEST_RUN + 1)
                      for start, after in zip(starts, starts[run:])], np.uint32) % BUCKETS).astype("<u2")


@F.arrow_udf(BinaryType())
def _hashed(texts: pa.Array) -> pa.Array:
    return pa.array([word_runs(text.as_py()).tobytes() for text in texts], pa.binary())


def _bucket_counts(hashed: DataFrame) -> list[int]:
    """Features per bucket; each task sends at most one row per bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for runs in batch.column(0):
                totals += np.bincount(np.frombuffer(runs.as_buffer(), "<u2"), minlength=BUCKETS)
        held = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(totals[held])], ["bucket", "n"])

    counts = [0] * BUCKETS
    for bucket, n in hashed.select("runs").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def gains(documents: list[int], targets: list[int]) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's share of target and of document features, each bucket filled by one more."""
    all_documents, all_targets, n = sum(documents), sum(targets), len(documents)
    return np.array([math.floor(1000 * math.log((t + 1) * (all_documents + n) / ((s + 1) * (all_targets + n))))
                     for s, t in zip(documents, targets)], np.int64)


def _noise(ids: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, from a hash of the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(ids.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def drawn_like(docs: DataFrame, targets: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42,
               id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Weigh whole documents by their resemblance to the texts of ``targets``, and draw ``percent`` of them.

    Only documents of ``least_words`` words or more can be drawn; their number, times
    ``percent`` and rounded down, is drawn.  Returns ``doc``, a struct of the columns of
    ``docs`` but the text; ``n_features``; ``weight``, the sum of its features' :func:`gains`;
    ``score``, the weight with noise; and ``rank`` from 1 by falling score, null if not drawn.
    Equal scores rank by id; rows that repeat an id have the same noise and rank in no set
    order.  Null and empty texts have no features and weigh 0.  Without targets, documents of
    rare features weigh more.  An empty table gives an empty result.
    """
    others = [docs[c] for c in docs.columns if c.lower() != text_column.lower()]
    hashed = stored(docs.select(F.struct(*others).alias("doc"), _hashed(docs[text_column].cast("binary")).alias("runs")), "word-runs")
    gain = gains(_bucket_counts(hashed), _bucket_counts(targets.select(_hashed(targets[text_column].cast("binary")).alias("runs"))))

    @F.arrow_udf("long")
    def weigh(rows: pa.Array) -> pa.Array:
        return pa.array([int(gain[np.frombuffer(runs.as_buffer(), "<u2")].sum()) for runs in rows], pa.int64())

    n_features = (F.length("runs") / 2).cast("long")
    # n words have n runs of one word, n - 1 of two and n - 2 of three.
    can_be_drawn = n_features >= sum(max(0, least_words - run) for run in range(LONGEST_RUN))
    scored = hashed.select("doc", n_features.alias("n_features"), weigh("runs").alias("weight"), can_be_drawn.alias("candidate"))
    scored = scored.withColumn("score", F.col("weight") + _noise(F.col(f"doc.{id_column}"), seed))
    placed = global_positions(scored, [F.col("candidate").desc(), F.col("score").desc(), F.col(f"doc.{id_column}").asc()])
    candidates = placed.agg(F.count_if("candidate")).first()[0]
    rank = F.when(F.col("position") < candidates * percent // 100, F.col("position") + 1)
    return placed.select("doc", "n_features", "weight", "score", rank.alias("rank"))


def sampling_report(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Weight, score and rank of every document, drawn by resemblance to ``targets``."""
    return drawn_like(docs.select("doc_id", "text"), targets).select("doc.doc_id", "n_features", "weight", "score", "rank")
