"""SimHash near-duplicates, searched in Burkhard-Keller trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.bk_tree import BKForest, smallest_reachable
from basketry.llm.components import connected_components
from basketry.llm.storage import stored

HASH_SEED = 42


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """64-bit SimHash of a UTF-8 text: a bit is 1 if set in over half of the shingles' hashes.

    Words are what white space separates, with A-Z in lower case.  A text of
    fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[min(shingle_words, len(words)) - 1:]
    starts = np.concatenate([[0], ends[:len(last) - 1] + 1])
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, len(last), 65536):
        spans = zip(starts[at:at + 65536].tolist(), last[at:at + 65536].tolist())
        hashes = np.array([digest(line[start:end], HASH_SEED) for start, end in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(last), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``id_column`` and the ``fingerprint`` (the 64 bits as a signed long) of each row."""
    kind = docs.schema[id_column].dataType.simpleString()

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(text.as_py(), shingle_words) for text in batch.column(1)], "<u8")
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view("<i8"))], ["id", "fingerprint"])

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    return texts.mapInArrow(of, f"id {kind}, fingerprint long").withColumnRenamed("id", id_column)


def near_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links between distinct fingerprints that differ in at most ``max_bits`` bits.

    Returns enough links (``a``, ``b``) to connect all that such pairs connect.
    The 64 bits are cut into ``max_bits`` + 6 blocks.  Two near fingerprints
    differ in at most ``max_bits`` blocks, so for some choice of that many blocks
    the others are all equal: each choice deals the fingerprints into shards by
    the other blocks.  With 2 bits a shard has at most 65,536 members, however
    many documents there are.  Every shard is searched in its own tree.
    """
    blocks = max_bits + 6
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = []
    for free in combinations(range(blocks), max_bits):
        mask = (1 << 64) - 1
        for i in free:
            mask &= ~((1 << edges[i + 1]) - (1 << edges[i]))
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    shards = (prints.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("kept"))
        for i, mask in enumerate(masks)])).alias("shard"))
        .groupBy("shard").agg(F.collect_list("fingerprint").alias("members")).where("size(members) > 1"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column(0)
            values = members.flatten().to_numpy(zero_copy_only=False)
            tree = np.repeat(np.arange(len(members)), members.value_lengths().to_numpy(zero_copy_only=False))
            found = smallest_reachable(len(values), BKForest(values.view(np.uint64), tree).links(max_bits))
            linked = np.flatnonzero(found != np.arange(len(values)))
            yield pa.RecordBatch.from_arrays([pa.array(values[linked]), pa.array(values[found[linked]])], ["a", "b"])

    return shards.select("members").mapInArrow(search, "a long, b long").distinct()


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group rows whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns ``id_column``, ``fingerprint`` (signed long) and ``component_id``, the
    smallest id of the row's group, for every row of ``docs``.  Equal fingerprints
    are one node of the search, so a group of copies costs one row, whatever its
    size.  Null, empty and blank texts all have fingerprint 0 and form a group like
    any other.  Repeated ids keep their rows; a group in which every id is null has
    a null ``component_id``.  An empty table gives an empty result.
    """
    rows = stored(fingerprints(docs, shingle_words, id_column, text_column), "fingerprints")
    classes = stored(rows.groupBy("fingerprint").agg(F.min(id_column).alias("first_id")), "classes")
    labels = connected_components(near_fingerprints(classes, max_bits))
    labelled = classes.join(labels, classes.fingerprint == labels.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = labelled.join(smallest, "component").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select(id_column, "fingerprint", "component_id")


def fingerprint_report(docs: DataFrame) -> DataFrame:
    """Three-word fingerprints of ``docs`` in hexadecimal, linked at two bits or fewer."""
    return simhash_groups(docs, shingle_words=3, max_bits=2).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
