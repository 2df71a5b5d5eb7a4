"""Cross-entropy difference scores from matched n-gram language models.

A target model is counted on texts labelled good, a background model on all texts.
Both are bigram models over one vocabulary with the same smoothing, so the difference
of their losses per token says how much a text resembles the target.

Words and pairs are known by a hash.  Documents are counted in chunks, and each chunk is told
the corpus counts of what it holds.  So no step needs the whole table of counts, and even the
most frequent word is one entry per chunk.  Texts are compressed and move once, to their chunk.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from basketry.llm.quality import good_ids
from basketry.llm.storage import filed

#: Text of the documents that are counted and scored together.
CHUNK_BYTES = 8 << 20
#: Counts are summed in ranges of hashes: at least so many, and one for so many bytes of text.
LEAST_RANGES, RANGE_BYTES = 1024, 32 << 20
#: Bytes that tell the words and pairs of one range apart.
KEY_BYTES = 5
#: Share of each word model that is spread evenly over the vocabulary.
UNSEEN = 0.1
#: Weight, in counts, of the word model within the pair model.
BACKOFF = 5.0

_START = np.uint64(0x9E3779B97F4A7C14)
_PAIR = np.uint64(0xBF58476D1CE4E5B9)
_ONE = np.uint64(1)


def hashes_of(text: bytes | None) -> np.ndarray:
    """Hashes of a start mark and a text's n words, which are even, then of its n pairs, which are odd.

    A text without words has none.
    """
    words = np.array([_START, *map(xxhash.xxh3_64_intdigest, (text or b"").split())], np.uint64) & ~_ONE
    return np.concatenate([words, words[:-1] * _PAIR + words[1:] | _ONE]) if len(words) > 1 else words[:0]


def losses(own: tuple[np.ndarray, np.ndarray], counts: np.ndarray, totals: np.ndarray, n_words: int,
           is_target: bool) -> tuple[int, float, float]:
    """Tokens of a text and their mean loss in nats under the target and the background model.

    ``own`` has the place of each of the text's :func:`hashes_of` among the columns of
    ``counts``, and how often the text holds it.  ``counts`` has a row for good and one for all
    texts.  ``totals`` are the tokens of both, ``n_words`` the size of the vocabulary.  The
    text's own counts are taken out of the models first, as if it had not been seen.
    """
    place, times = own
    n = len(place) // 2
    if not n:
        return 0, 0.0, 0.0
    found = []
    for model, counted in ((0, is_target), (1, True)):
        # What stands nowhere else in the corpus may have no count at all.
        left = np.maximum(counts[model, place] - times * counted, 0).astype(float)
        before, word, pair = left[:n], left[1:n + 1], left[n + 1:]
        single = (1 - UNSEEN) * word / max(1.0, totals[model] - n * counted) + UNSEEN / n_words
        found.append(float(-np.log((pair + BACKOFF * single) / (before + BACKOFF)).mean()))
    return n, found[0], found[1]


def _keys(hashes: np.ndarray, range_bits: int) -> np.ndarray:
    """The range of each hash, and below it the bits that are kept; the last still tells pairs from words."""
    kept = np.uint64(64 - range_bits - 8 * KEY_BYTES + 1)
    return hashes >> kept << _ONE | hashes & _ONE


@F.arrow_udf(BinaryType())
def _compressed(texts: pa.Array) -> pa.Array:
    small = zstandard.ZstdCompressor(level=3)
    return pa.array([small.compress(text.as_py() or b"") for text in texts], pa.binary())


def _chunk(rows: pa.Table) -> tuple[pa.Table, list[bool], list[np.ndarray]]:
    """Documents of a chunk, whether each is labelled good, and the hashes of its words and pairs."""
    pa.system_memory_pool().release_unused()  # what the chunk before took
    marks = pc.is_null(rows["packed"])
    docs = rows.filter(pc.invert(marks))
    good = pc.is_in(docs["id"], value_set=rows["id"].filter(marks).combine_chunks())
    unpack = zstandard.ZstdDecompressor().decompress
    return docs, good.to_pylist(), [hashes_of(unpack(text.as_py())) for text in docs["packed"]]


def _small(counts: Iterable[np.ndarray]) -> pa.Array:
    """Compressed counts: most are small, and so take about a byte each on their way."""
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.array([compress(x.tobytes()) for x in counts], pa.binary())


def _joined(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    """Undo :func:`_small` and put all counts in one array."""
    unpack = zstandard.ZstdDecompressor().decompress
    return np.frombuffer(b"".join(map(unpack, column.to_pylist())), kind)


def _corpus_counts(filed_docs: DataFrame, range_bits: int) -> DataFrame:
    """For each chunk and range of hashes: corpus counts of what the chunk holds, in ascending order, and the range's totals."""
    ranges = 1 << range_bits
    edges = np.arange(1, ranges, dtype=np.uint64) << np.uint64(8 * KEY_BYTES)

    def count(rows: pa.Table) -> pa.Table:
        _, good, hashes = _chunk(rows)
        keys = _keys(np.concatenate([np.empty(0, np.uint64), *hashes]), range_bits)
        held, place, every = np.unique(keys, return_inverse=True, return_counts=True)
        of_good = np.bincount(place[np.repeat(np.array(good, bool), list(map(len, hashes)))], minlength=len(held))
        cuts = [0, *np.searchsorted(held, edges).tolist(), len(held)]
        short = np.ascontiguousarray(held.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES])
        parts = lambda column: [column[a:b] for a, b in zip(cuts, cuts[1:])]
        return pa.table([pa.array(range(ranges), pa.int64()), pa.array([rows["chunk"][0].as_py()] * ranges, pa.int64()),
                         pa.array([x.tobytes() for x in parts(short)], pa.binary()),
                         _small(parts(of_good.astype("<u4"))), _small(parts(every.astype("<u4")))],
                        ["range", "chunk", "keys", "good", "every"])

    def add(rows: pa.Table) -> pa.Table:
        short = np.frombuffer(b"".join(rows["keys"].to_pylist()), np.uint8).reshape(-1, KEY_BYTES)
        keys = np.zeros((len(short), 8), np.uint8)
        keys[:, :KEY_BYTES] = short
        held, place = np.unique(keys.view("<u8")[:, 0], return_inverse=True)
        good, every = (np.bincount(place, _joined(rows[name], "<u4"), len(held)).astype("<i8") for name in ("good", "every"))
        pairs = held & _ONE == 1
        ends = np.cumsum([len(x) // KEY_BYTES for x in rows["keys"].to_pylist()])[:-1]
        totals = good[pairs].sum(), every[pairs].sum(), len(held) - pairs.sum()
        return pa.table([rows["range"], rows["chunk"],
                         *(_small(np.split(counts[place], ends)) for counts in (good, every)),
                         *(pa.array([int(x)] * len(rows), pa.int64()) for x in totals)],
                        ["range", "chunk", "good", "every", "n_good", "n_every", "n_words"])

    return (filed_docs.groupBy("chunk").applyInArrow(count, "range long, chunk long, keys binary, good binary, every binary")
            .groupBy("range").applyInArrow(add, "range long, chunk long, good binary, every binary, "
                                                "n_good long, n_every long, n_words long"))


def cross_entropy_scores(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """Score every document by its loss under the target model less that under the background model.

    ``labels`` has ``id_column`` and ``quality``, 1 for good; contradictory labels count as bad.
    Every document labelled good is counted in the target model.

    Returns ``doc``, a struct of the columns of ``docs`` but the text; ``n_tokens``;
    ``target_loss`` and ``background_loss`` per token; and ``score``, their difference: the
    lower, the more like the texts labelled good.  Null, empty and blank texts have no tokens
    and score 0.  Without good labels every score leans on an empty target model and is 0.  An
    empty table gives an empty result.  Of the words and pairs in the corpus, about one in
    100,000 is taken for another, whatever its size.  Rows that share an id are scored by one task.
    """
    size = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    n_chunks = size // CHUNK_BYTES + 1
    range_bits = (max(LEAST_RANGES, size // RANGE_BYTES) - 1).bit_length()
    others = [docs[c] for c in docs.columns if c.lower() != text_column.lower()]
    texts = docs.select(F.struct(*others).alias("doc"), docs[id_column].alias("id"),
                        _compressed(docs[text_column].cast("binary")).alias("packed"))
    # Good labels travel as rows without a text, to the chunk that has the document.
    marks = good_ids(labels, id_column).where("labelled is not null").select(
        F.lit(None).cast(texts.schema["doc"].dataType).alias("doc"), F.col("labelled").alias("id"), F.lit(None).cast("binary").alias("packed"))
    # Documents without an id have no label; their texts deal them out.
    chunk = F.pmod(F.when(F.col("id").isNull(), F.xxhash64("packed")).otherwise(F.xxhash64("id")), F.lit(n_chunks))
    in_chunks = filed(texts.unionByName(marks).withColumn("chunk", chunk), "chunk", size, "scored_texts")

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        docs_, good, hashes = _chunk(rows)
        answers = answers.sort_by("range")
        n_good, n_every, n_words = (int(answers[name].to_numpy().sum()) for name in ("n_good", "n_every", "n_words"))
        _, place, _ = np.unique(_keys(np.concatenate([np.empty(0, np.uint64), *hashes]), range_bits), return_inverse=True, return_counts=True)
        counts = np.array([_joined(answers[name], "<i8") for name in ("good", "every")])
        found, at = [], 0
        for mine, is_good in zip(hashes, good):
            own, back, times = np.unique(place[at:at + len(mine)], return_inverse=True, return_counts=True)
            found.append(losses((own[back], times[back]), counts, (n_good, n_every), n_words, is_good))
            at += len(mine)
        n, target, background = (np.array([x[i] for x in found]) for i in range(3))
        return pa.table([docs_["doc"], pa.array(n, pa.int64()), pa.array(target, pa.float64()),
                         pa.array(background, pa.float64()), pa.array((target - background) * (n_good > 0), pa.float64())],
                        ["doc", "n_tokens", "target_loss", "background_loss", "score"])

    schema = texts.select("doc", *(F.lit(0).cast(kind).alias(name) for name, kind in (
        ("n_tokens", "long"), ("target_loss", "double"), ("background_loss", "double"), ("score", "double")))).schema
    return in_chunks.groupBy("chunk").cogroup(_corpus_counts(in_chunks, range_bits).groupBy("chunk")).applyInArrow(score, schema)


def scoring_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Cross-entropy difference of every document."""
    return cross_entropy_scores(docs.select("doc_id", "text"), labels).select(
        "doc.doc_id", "n_tokens", "target_loss", "background_loss", "score")
