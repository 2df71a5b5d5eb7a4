"""Benchmark decontamination by a prefix-filtered join of word windows.

A window is ``window_words`` consecutive words of a benchmark item.  A document
can only hold a window if it holds the window's rarest word, so that word alone
is the window's necessary prefix: documents are joined with the windows on it.
The word's place in the window bounds where the window may start and end in the
document, and what is left is compared word for word.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

#: Bytes to lower case, and everything that is no letter, digit or non-ASCII byte to a space.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

#: Benchmark text that is broadcast at a time; a larger benchmark takes more turns.
BLOCK_BYTES = 16 << 20


def words_of(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case."""
    return (text or b"").translate(_WORD_BYTES).split()


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Half-open spans, ascending, with overlapping and touching ones joined."""
    joined: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if joined and start <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(end, joined[-1][1]))
        else:
            joined.append((start, end))
    return joined


class WindowIndex:
    """The windows of a block of items under their rarest words."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], rarity: dict[bytes, int], window_words: int):
        self.items = items
        anchors: dict[bytes, dict[tuple[int, int, int], list[int]]] = defaultdict(lambda: defaultdict(list))
        for i, (_, words) in enumerate(items):
            length = min(window_words, len(words))
            for start in range(len(words) - length + 1 if words else 0):
                at = min(range(start, start + length), key=lambda k: (rarity.get(words[k], 0), words[k], k))
                anchors[words[at]][i, at, length].append(start)
        self.anchors = {word: [(*place, starts) for place, starts in places.items()]
                        for word, places in anchors.items()}

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """Spans of document words inside windows, and the positions of the items they are from."""
        spans, found = [], set()
        if self.anchors.keys().isdisjoint(words):
            return spans, found
        for at, word in enumerate(words):
            for item, place, length, starts in self.anchors.get(word, ()):
                sought = self.items[item][1]
                for start in starts:
                    first = at - place + start
                    if 0 <= first <= len(words) - length and words[first:first + length] == sought[start:start + length]:
                        spans.append((first, first + length))
                        found.add(item)
        return merged(spans), found


def _document_frequency(texts: DataFrame, vocabulary: frozenset[bytes]) -> dict[bytes, int]:
    """In how many rows each word of ``vocabulary`` stands, over all rows."""
    known = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                rows.update(known.value.intersection(words_of(text.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array(list(rows), pa.binary()), pa.array(list(rows.values()), pa.int64())],
                                         ["word", "n"])

    found = texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n"))
    return {bytes(word): n for word, n in found.collect()}


def contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = 13, text_column: str = "text",
                  item_column: str = "item_id", item_text_column: str = "text",
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Find every occurrence of a benchmark window in every document.

    Returns, for each row of ``docs``: ``doc``, a struct of all its columns (so no
    name can clash); ``n_words``; ``n_hit``, the words inside any occurrence;
    ``spans``, the merged word ranges; and ``items``, the sorted distinct ids, as
    strings, of the items whose windows occur.  An item of fewer words than a window is
    one window; null, empty and wordless texts have no words on either side and
    match nothing.  An item without an id marks words but is not listed.

    The benchmark is taken in blocks of at most ``block_bytes`` or one item, each
    broadcast to a pass over the documents; most benchmarks are one block.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_column).cast("string").alias("item"),
                             F.col(item_text_column).cast("binary").alias("text")).where("text is not null")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 2 * total // block_bytes + 1
    found = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"),
                        F.col(text_column).cast("binary").alias("text"), F.lit(0).cast("long").alias("n_words"),
                        F.array().cast("array<struct<start:long,end:long>>").alias("spans"),
                        F.array().cast("array<string>").alias("items"))
    schema = found.schema
    for block in range(blocks):
        held: list[Row] = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).distinct().collect()
        texts = [(row.item, words_of(row.text)) for row in held]
        rarity = _document_frequency(found.select("text"), frozenset(word for _, words in texts for word in words))
        index = spark.sparkContext.broadcast(WindowIndex(texts, rarity, window_words))

        def scan(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                n_words, spans, names = [], [], []
                for text, old_spans, old_names in zip(*(batch.column(i) for i in (1, 3, 4))):
                    words = words_of(text.as_py())
                    new, by = index.value.find(words)
                    n_words.append(len(words))
                    spans.append([{"start": start, "end": end} for start, end in
                                  merged([*((x["start"], x["end"]) for x in old_spans.as_py()), *new])])
                    names.append(sorted({*old_names.as_py(), *(index.value.items[i][0] for i in by)} - {None}))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), batch.column(1), pa.array(n_words, pa.int64()),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                    pa.array(names, pa.list_(pa.string()))], batch.schema.names)

        found = found.mapInArrow(scan, schema)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span.end - span.start)
    return found.select("doc", "n_words", hit.alias("n_hit"), "spans", "items")


def is_contaminated(share: int = 20) -> F.Column:
    """True where at least one word in ``share`` lies inside benchmark windows."""
    return (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Words inside 13-word benchmark windows per document, and the items they are from."""
    return contamination(docs.select("doc_id", "text"), benchmark).select(
        "doc.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))
