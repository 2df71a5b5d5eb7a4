"""Cut passages that stand more than once in a corpus, wherever they do.

Every string of ``length`` bytes has two anchors: of the 32-byte strings inside it, the
leftmost with the smallest hash, in two orders.  Equal strings have equal anchors, so only
stretches around a pair of anchors that occurs again need comparing.  Those with one pair meet in one
task, where a Burrows-Wheeler transform of the stretches finds what they share.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.bwt import repeated_starts
from basketry.llm.contamination import merged
from basketry.llm.storage import new_folder, stored

ANCHOR_BYTES = 32
#: Bytes of stretches that are searched together, beyond which the next anchor starts a new search.
SEARCH_BYTES = 1 << 20
#: Compressed text that one bucket of the distinct texts holds.
BUCKET_BYTES = 16 << 20


def _smallest(values: np.ndarray, window: int) -> np.ndarray:
    """For each ``window`` in a row, the upper half of the smallest value, and in the lower half its place.

    Values with equal upper halves count as a tie, which goes to the left.
    """
    least = values & np.uint64(0xFFFFFFFF00000000) | np.arange(len(values), dtype=np.uint64)
    run = 1
    while run < window:
        by = min(run, window - run)
        least = np.minimum(least[:-by], least[by:])
        run += by
    return least


def anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of a text's pairs of anchors, and the first and last start of the strings that have each.

    The second anchor is the smallest by another order.  A short string that many texts share
    so does not bring all that stands around it together.
    """
    window = length - ANCHOR_BYTES + 1
    if len(text) < length:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    found, step, factor = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1), 1, 0x9E3779B97F4A7C15
    while step < ANCHOR_BYTES:
        found = found[:-step] * np.uint64(factor) + found[step:]
        step, factor = 2 * step, factor * factor % (1 << 64)
    found ^= found >> np.uint64(31)
    found *= np.uint64(0xBF58476D1CE4E5B9)
    found ^= found >> np.uint64(29)
    one = _smallest(found, window)
    other = _smallest(found * np.uint64(0x94D049BB133111EB), window)
    first = np.flatnonzero(np.concatenate([[True], (one[1:] != one[:-1]) | (other[1:] != other[:-1])]))
    at, beside = (chosen[first] & np.uint64(0xFFFFFFFF) for chosen in (one, other))
    return found[at] * np.uint64(0x9E3779B97F4A7C15) + found[beside], first, np.append(first[1:], len(one)) - 1


def _distinct_texts(texts: DataFrame) -> DataFrame:
    """One row per text, compressed, with its number of copies, filed by ``key`` so that joins on it move no text."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        small = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            copies: dict[bytes, list] = {}
            for text in batch.column(0):
                raw = text.as_py()
                copies.setdefault(hashlib.md5(raw).digest(), [raw, 0])[1] += 1
            yield pa.RecordBatch.from_arrays([
                pa.array(list(copies), pa.binary()), pa.array([small.compress(raw) for raw, _ in copies.values()], pa.binary()),
                pa.array([n for _, n in copies.values()], pa.int64())], ["key", "packed", "copies"])

    spark = texts.sparkSession
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    # With fewer buckets than shuffle partitions, a join would deal the texts out again.
    buckets = min(100_000, max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // (2 * BUCKET_BYTES) + 1))
    name = f"texts_{uuid.uuid4().hex}"
    (texts.mapInArrow(pack, "key binary, packed binary, copies long").repartition(buckets, "key")
     .groupBy("key").agg(F.first("packed").alias("packed"), F.sum("copies").alias("copies"))
     .write.bucketBy(buckets, "key").option("path", new_folder(spark, "texts")).saveAsTable(name))
    filed = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only the name: the files are the table's own folder, and are still read
    return filed


def _repeated_anchors(texts: DataFrame, length: int) -> DataFrame:
    """Per text, the hashes of its anchors that occur more than once in the corpus."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for at in range(0, len(batch), 500):
                part, keys, hashes, counts = batch.slice(at, 500), [], [], []
                for key, packed, copies in zip(*(part.column(i).to_pylist() for i in range(3))):
                    held, n = np.unique(anchors(unpack(packed), length)[0], return_counts=True)
                    keys += [key] * len(held)
                    hashes.append(held.view(np.int64))
                    counts.append(n * copies)
                yield pa.RecordBatch.from_arrays([
                    pa.array(keys, pa.binary()), pa.array(np.concatenate(hashes)), pa.array(np.concatenate(counts))],
                    ["key", "anchor", "n"])

    # Stored, as it is read twice.
    rows = stored(texts.select("key", "packed", "copies").mapInArrow(find, "key binary, anchor long, n long"), "anchors")
    again = rows.groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1").select("anchor")
    return rows.join(again, "anchor").groupBy("key").agg(F.collect_list("anchor").alias("anchors"))


def _stretches(texts: DataFrame, repeated: DataFrame, length: int) -> DataFrame:
    """The stretches of text around repeated anchors; equal ones of a batch are one row.

    ``places`` holds 24 bytes per occurrence: the text's key and where the stretch starts.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            held: dict[tuple[int, bytes], list] = {}
            for key, packed, copies, wanted in zip(*(batch.column(i) for i in range(4))):
                text, key, copies = unpack(packed.as_py()), key.as_py(), copies.as_py()
                hashes, first, last = anchors(text, length)
                hashes = hashes.view(np.int64)
                chosen = np.isin(hashes, wanted.values.to_numpy())
                for anchor, start, end in zip(hashes[chosen].tolist(), first[chosen].tolist(), last[chosen].tolist()):
                    found = held.setdefault((anchor, text[start:end + length]), [0, []])
                    found[0] += copies
                    found[1].append(key + start.to_bytes(8, "little"))
            yield pa.RecordBatch.from_arrays([
                pa.array([anchor for anchor, _ in held], pa.int64()), pa.array([text for _, text in held], pa.binary()),
                pa.array([n for n, _ in held.values()], pa.int64()),
                pa.array([b"".join(places) for _, places in held.values()], pa.binary())],
                ["anchor", "stretch", "n", "places"])

    joined = texts.join(repeated, "key").select("key", "packed", "copies", "anchors")
    return joined.mapInArrow(cut, "anchor long, stretch binary, n long, places binary")


def _search(rows: dict[int, dict[bytes, list]], length: int) -> pa.RecordBatch:
    """Spans of repeated strings in each occurrence of the stretches of some anchors."""
    compared = [stretch for stretches in rows.values() if len(stretches) > 1 for stretch in stretches]
    again: dict[bytes, np.ndarray] = {}
    if compared:
        sizes = np.array([len(stretch) + 1 for stretch in compared])
        ends = np.cumsum(sizes) - 1
        symbols = np.frombuffer(b"\0".join(compared) + b"\0", np.uint8).astype(np.int64) + len(compared)
        symbols[ends] = np.arange(len(compared))
        found = repeated_starts(symbols, length)
        again = {stretch: found[end - len(stretch):end - length + 1] for stretch, end in zip(compared, ends.tolist())}
    keys, starts, stops = [], [], []
    for stretches in rows.values():
        for stretch, (n, places) in stretches.items():
            flags = np.ones(len(stretch) - length + 1, bool) if n > 1 else again.get(stretch)
            if flags is None or not flags.any():
                continue
            edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8))).reshape(-1, 2).tolist()
            for places_of_batch in places:
                for at in range(0, len(places_of_batch), 24):
                    begin = int.from_bytes(places_of_batch[at + 16:at + 24], "little")
                    for first, last in edges:
                        keys.append(places_of_batch[at:at + 16])
                        starts.append(begin + first)
                        stops.append(begin + last - 1 + length)
    return pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(starts, pa.int64()), pa.array(stops, pa.int64())],
                                      ["key", "start", "end"])


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """``key`` of each text with repeated strings, and the byte ``spans`` that they cover."""
    stretches = _stretches(texts, _repeated_anchors(texts, length), length)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: dict[int, dict[bytes, list]] = {}
        size = 0
        for batch in batches:
            for anchor, stretch, n, places in zip(*(batch.column(i) for i in range(4))):
                anchor, stretch = anchor.as_py(), stretch.as_py()
                if anchor not in rows and size > SEARCH_BYTES:
                    yield _search(rows, length)
                    rows, size = {}, 0
                found = rows.setdefault(anchor, {})
                if stretch not in found:
                    found[stretch] = [0, []]
                    size += len(stretch)
                found[stretch][0] += n.as_py()
                found[stretch][1].append(places.as_py())
        yield _search(rows, length)

    size = texts.agg(F.sum(F.length("packed"))).first()[0] or 0
    return (stretches.repartition(size // BUCKET_BYTES + 1, "anchor").sortWithinPartitions("anchor")
            .mapInArrow(search, "key binary, start long, end long")
            .groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans")))


def cleaned_texts(texts: DataFrame, length: int) -> DataFrame:
    """``key``, ``n_bytes``, removed ``spans`` and ``kept`` bytes of each distinct text."""
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part, sizes, cuts, kept = batch.slice(at, 1000), [], [], []
                for packed, found in zip(part.column(1), part.column(2).to_pylist()):
                    text = unpack(packed.as_py())
                    spans = merged([(x["start"], x["end"]) for x in found or ()])
                    edges = [0, *(edge for span in spans for edge in span), len(text)]
                    sizes.append(len(text))
                    cuts.append([{"start": a, "end": b} for a, b in spans])
                    kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array(sizes, pa.int64()),
                    pa.array(cuts, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                    pa.array(kept, pa.binary())], ["key", "n_bytes", "spans", "kept"])

    return (texts.join(repeated_spans(texts, length), "key", "left").select("key", "packed", "spans")
            .mapInArrow(remove, "key binary, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"))


def _keyed(docs: DataFrame, text_column: str) -> DataFrame:
    text = F.coalesce(F.col(text_column).cast("binary"), F.lit(b""))
    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), text.alias("text"),
                       F.unhex(F.md5(text)).alias("key"))


def without_repeats(docs: DataFrame, length: int = 200, text_column: str = "text") -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts elsewhere.

    Texts count as UTF-8 bytes, matches never cross documents, and all strings are judged on
    the input.  Returns ``doc``, a struct of all columns of a row of ``docs`` (so no name can
    clash); ``n_bytes``; ``spans``, the removed byte ranges, merged; and ``kept``, the bytes that
    stay.  So documents of ``length`` bytes or more that have a copy lose all their text.
    Null and empty texts have no bytes.  An empty table gives an empty result.
    ``length`` must be at least 32.
    """
    rows = _keyed(docs, text_column)
    return rows.select("doc", "key").join(cleaned_texts(_distinct_texts(rows.select("text")), length), "key").drop("key")


def passage_report(docs: DataFrame) -> DataFrame:
    """Size, removed bytes and spans, and digest of what stays, for strings of 200 bytes.

    Texts are digested before they meet their documents, so that no text is moved for it.
    """
    rows = _keyed(docs, "text")
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span.end - span.start)
    digests = cleaned_texts(_distinct_texts(rows.select("text")), 200).select(
        "key", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
    return rows.select("doc.doc_id", "key").join(digests, "key").drop("key")
