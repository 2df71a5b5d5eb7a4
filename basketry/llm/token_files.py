"""Token-id files: every id in the fewest bits that its vocabulary allows.

A file holds segments, one after another.  All numbers are little-endian:

    header        magic "PACKIDS1", then u32 shard, segment, bits per id,
                  ids per block; u64 documents, ids, bytes of the whole segment
    documents     i64 id of each document, u8 1 where that id is not null,
                  u64 start of each document among the segment's ids, and the end
    blocks        u64 byte offset of each block of ids, and the end
    ids           the blocks, each packed from the lowest bit up
    end mark      one byte, 0x0A

Shards ascend with the document id, and so do the segments of a shard.  Eight
ids of w bits fill exactly w bytes, so NumPy packs and unpacks eight columns at
a time, and any range of ids is read from the blocks that it touches.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.bpe import forget_encoders, fragment_encoder
from basketry.llm.storage import new_folder

MAGIC = b"PACKIDS1"
HEADER = struct.Struct("<8s4I3Q")
BLOCK_IDS = 8192
SEGMENT_IDS = 250_000
END_MARK = b"\n"


def id_bits(vocabulary_size: int) -> int:
    """Fewest bits that hold every id below ``vocabulary_size``."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Pack unsigned ids of ``bits`` (1 to 32) bits each; the last byte is zero-filled."""
    eights = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    eights.reshape(-1)[:len(ids)] = ids
    packed = np.zeros((len(eights), bits), np.uint8)
    for lane in range(8):
        first, shift = divmod(lane * bits, 8)
        value = eights[:, lane] << np.uint64(shift)
        for k in range(-(-(shift + bits) // 8)):
            packed[:, first + k] |= (value >> np.uint64(8 * k)).astype(np.uint8)
    return packed.tobytes()[:-(-len(ids) * bits // 8)]


def unpack_ids(packed: bytes | memoryview, n_ids: int, bits: int) -> np.ndarray:
    """Undo :func:`pack_ids`."""
    rows = np.zeros((-(-n_ids // 8), bits), np.uint8)
    rows.reshape(-1)[:-(-n_ids * bits // 8)] = np.frombuffer(packed, np.uint8, -(-n_ids * bits // 8))
    ids = np.empty((len(rows), 8), "<u4")
    for lane in range(8):
        first, shift = divmod(lane * bits, 8)
        value = np.zeros(len(rows), np.uint64)
        for k in range(-(-(shift + bits) // 8)):
            value |= rows[:, first + k].astype(np.uint64) << np.uint64(8 * k)
        ids[:, lane] = (value >> np.uint64(shift)) & np.uint64((1 << bits) - 1)
    return ids.reshape(-1)[:n_ids]


@dataclass
class Segment:
    """One segment over any buffer, such as ``bytes`` or a memory-mapped file."""

    buffer: memoryview

    def __post_init__(self):
        magic, self.shard, self.number, self.bits, self.block_ids, self.n_docs, self.n_ids, self.n_bytes = \
            HEADER.unpack_from(self.buffer)
        if magic != MAGIC:
            raise ValueError("not a token-id segment")
        at = HEADER.size
        self.doc_ids = np.frombuffer(self.buffer, "<i8", self.n_docs, at)
        at += 8 * self.n_docs
        self.has_id = np.frombuffer(self.buffer, np.uint8, self.n_docs, at).astype(bool)
        at += self.n_docs
        self.starts = np.frombuffer(self.buffer, "<u8", self.n_docs + 1, at).astype(np.int64)
        at += 8 * (self.n_docs + 1)
        blocks = -(-self.n_ids // self.block_ids) + 1
        self.offsets = np.frombuffer(self.buffer, "<u8", blocks, at).astype(np.int64)
        self.data = at + 8 * blocks

    def ids(self, start: int = 0, end: int | None = None) -> np.ndarray:
        """Ids ``start`` to ``end``, unpacked from the blocks that hold them."""
        end = self.n_ids if end is None else end
        if end <= start:
            return np.empty(0, "<u4")
        first, last = start // self.block_ids, (end - 1) // self.block_ids + 1
        held = min(last * self.block_ids, self.n_ids) - first * self.block_ids
        packed = self.buffer[self.data + self.offsets[first]:self.data + self.offsets[last]]
        skip = start - first * self.block_ids
        return unpack_ids(packed, held, self.bits)[skip:skip + end - start]


def segment_bytes(shard: int, number: int, bits: int, doc_ids: list[int | None],
                  lengths: list[int], ids: np.ndarray, block_ids: int = BLOCK_IDS) -> bytes:
    """A segment without its end mark."""
    starts = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    blocks = [pack_ids(ids[at:at + block_ids], bits) for at in range(0, len(ids), block_ids)]
    offsets = np.concatenate([[0], np.cumsum([len(block) for block in blocks], dtype=np.int64)])
    body = b"".join([
        np.array([doc or 0 for doc in doc_ids], "<i8").tobytes(),
        np.array([doc is not None for doc in doc_ids], np.uint8).tobytes(),
        starts.astype("<u8").tobytes(), offsets.astype("<u8").tobytes(), *blocks])
    return HEADER.pack(MAGIC, shard, number, bits, block_ids, len(doc_ids), len(ids),
                       HEADER.size + len(body)) + body


def segments(content: bytes) -> Iterator[Segment]:
    """The segments of a file."""
    view, at = memoryview(content), 0
    while at < len(view):
        found = Segment(view[at:])
        yield found
        at += found.n_bytes + len(END_MARK)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int,
                      id_column: str = "doc_id", text_column: str = "text",
                      file_text_bytes: int = 16 << 20) -> None:
    """Encode whole texts and write their ids to new files in ``folder``.

    ``tokenizer_file`` is a path on the driver; its content travels with the job.
    Every document ends with ``end_id``.  Documents stand in ascending order of
    ``id_column``, null first; repeated ids are each written, in no set order.
    A null or empty text has only the end id.  An empty table gives no segments.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = file.read()
    bits = id_bits(max(fragment_encoder(vocabulary).tokenizer.get_vocab_size(), end_id + 1))
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, number = fragment_encoder(vocabulary), TaskContext.get().partitionId(), 0
        doc_ids, held, size = [], [], 0

        def segment() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), "<u4")
            packed = segment_bytes(shard, number, bits, doc_ids, [len(x) // 4 for x in held], ids)
            return pa.RecordBatch.from_arrays([pa.array([packed], pa.binary())], ["segment"])

        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                found = encoder.encode([text or b"" for text in part.column(1).to_pylist()])
                for doc_id, ids in zip(part.column(0).to_pylist(), found):
                    doc_ids.append(doc_id)
                    held.append(ids + end)
                    size += len(ids) // 4 + 1
                    if size >= SEGMENT_IDS:
                        yield segment()
                        doc_ids, held, size, number = [], [], 0, number + 1
        if doc_ids:
            yield segment()
        encoder.forget()

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ordered = texts.repartitionByRange(total // file_text_bytes + 1, "id").sortWithinPartitions("id")
    # The text sink writes each value's bytes as they are, followed by the separator.
    (ordered.mapInArrow(encode, "segment binary")
     .select(F.col("segment").cast("string")).write.option("lineSep", END_MARK.decode()).text(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of a folder of token-id files.

    ``start`` counts the ids of all documents before it, ``n_tokens`` its own ids,
    and ``ids`` has them as little-endian unsigned 32-bit integers.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "part-*")
             .load(folder).where("length > 0").select("content"))

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_encoders()  # the worker may have written the files
        for batch in batches:
            for content in batch.column(0):
                found = [(x.shard, x.n_ids) for x in segments(content.as_buffer())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([found[0][0]], pa.int64()), pa.array([sum(n for _, n in found)], pa.int64())],
                    ["shard", "n_ids"])

    # One row per file: where each shard starts among all ids.
    before, total = {}, 0
    for shard, n_ids in sorted(files.mapInArrow(sizes, "shard long, n_ids long").collect()):
        before[shard] = total
        total += n_ids

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_encoders()
        for batch in batches:
            for content in batch.column(0):
                start = None
                for segment in segments(content.as_buffer()):
                    start = before[segment.shard] if start is None else start
                    for first in range(0, segment.n_docs, 512):
                        last = min(first + 512, segment.n_docs)
                        edges = segment.starts[first:last + 1]
                        raw = segment.ids(edges[0], edges[-1]).tobytes()
                        cuts = ((edges - edges[0]) * 4).tolist()
                        yield pa.RecordBatch.from_arrays([
                            pa.array(segment.doc_ids[first:last], mask=~segment.has_id[first:last]),
                            pa.array(edges[:-1] + start), pa.array(np.diff(edges)),
                            pa.array([raw[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary()),
                        ], ["doc_id", "start", "n_tokens", "ids"])
                    start += segment.n_ids
        forget_encoders()

    return files.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")


def token_digests(docs: DataFrame, tokenizer_file: str, end_id: int = 2, folder: str | None = None) -> DataFrame:
    """Write the texts of ``docs`` to token-id files, read them back, and digest each document.

    Returns ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``, the CRC-32 of the
    document's ids: what a training job compares to know that its files are whole.
    The files go to ``folder``, which must be new, or to one of their own.
    """
    folder = folder or new_folder(docs.sparkSession, "token-files")
    write_token_files(docs, folder, tokenizer_file, end_id)
    return (read_token_files(docs.sparkSession, folder)
            .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))
