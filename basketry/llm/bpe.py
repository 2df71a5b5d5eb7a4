"""Byte-pair encoding of texts in fragments that no token can join, and decoding.

Two neighbouring bytes that stand together inside no token of a vocabulary can never be
merged, so a text may be cut between them.  The fragments are short and come again and
again; each is encoded on its own, and the ids are put together in order.
"""

from __future__ import annotations

import ctypes
import json
import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Fragments whose ids are remembered, and the longest that is: together they bound a worker's memory.
REMEMBERED, LONGEST_REMEMBERED = 100_000, 64
#: Bytes of text that are cut into fragments at once.
CUT_BYTES = 1 << 20

_APOSTROPHE = ord("'")
#: A line break before a word, a word with the space before it, or any white space left.
_WORD = re.compile(r"\n(?=[^ \n])| ?[^ \n]+|[ \n]+")


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte, and the byte it stands for.

    Visible characters stand for themselves; the other bytes take letters from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)).difference(visible))
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(others)}


def token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of each id; ids without a token have none."""
    vocabulary, letters = tokenizer.get_vocab(with_added_tokens=True), byte_letters()
    found = [b""] * (max(vocabulary.values(), default=-1) + 1)
    for token, at in vocabulary.items():
        found[at] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
    return found


def certain_cuts(tokens: list[bytes]) -> np.ndarray:
    """For each pair of bytes, 256 * first + second: whether a text is always cut between them.

    No token holds such a pair.  The tokenizer also splits texts into words before it merges,
    and looks at what follows: so no cut is made behind white space, before an apostrophe,
    which may begin a word's ending, or within a character.
    """
    cut = np.ones((256, 256), bool)
    for token in tokens:
        pair = np.frombuffer(token, np.uint8)
        cut[pair[:-1], pair[1:]] = False
    cut[sorted({chr(c).encode()[-1] for c in range(0x3001) if chr(c).isspace()})] = False
    cut[:, _APOSTROPHE] = False
    cut[:, 0x80:0xC0] = False
    return cut.reshape(-1)


def words_of(text: str) -> list[str]:
    """The words into which the tokenizer splits a text of letters with single spaces or line breaks between; none for others.

    A space belongs to the word behind it, a line break is a word of its own.
    """
    words = _WORD.findall(text)
    return words if all(word == "\n" or word.removeprefix(" ").isalpha() for word in words) else []


def release_memory() -> None:
    """Give memory that is free back to the system, not only to Python."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # glibc keeps what it frees
        trim(0)


class FragmentEncoder(dict):
    """Encodes texts exactly as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    Byte-level BPE vocabularies are encoded in fragments, whose ids this dictionary
    remembers; with other tokenizers, and in texts that hold an added token, texts are
    encoded whole.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        settings = json.loads(tokenizer_json)
        splitter, model = settings.get("pre_tokenizer") or {}, settings["model"]
        self.in_fragments = (
            model.get("type") == "BPE" and not model.get("dropout") and not settings.get("normalizer")
            and splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True) and not splitter.get("add_prefix_space"))
        self.added = [token["content"].encode() for token in settings.get("added_tokens", [])]
        if self.in_fragments:
            self.cut = certain_cuts(token_bytes(self.tokenizer))
            self.letters = {b: letter for letter, b in byte_letters().items()}
            self.merge = self.tokenizer.model.tokenize
            self.packed = [struct.pack("<I", i) for i in range(max(self.tokenizer.get_vocab().values(), default=-1) + 1)]
        release_memory()  # what reading the vocabulary took

    def __missing__(self, fragment: bytes) -> bytes:
        """Ids of a fragment; single words need no splitter, only merges, and several are put together from their own ids."""
        text = fragment.decode()
        if fragment.removeprefix(b" ").isalpha():
            packed = self.packed
            found = b"".join([packed[token.id] for token in self.merge(text.replace(" ", self.letters[0x20]))])
        elif text.removeprefix(" ").isalpha():
            found = b"".join([self.packed[token.id] for token in self.merge(fragment.decode("latin-1").translate(self.letters))])
        elif len(words := words_of(text)) > 1:
            found = b"".join([self[word.encode()] for word in words])
        else:
            found = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if len(fragment) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.forget_latest()
            self[fragment] = found
        return found

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each UTF-8 text as little-endian unsigned 32-bit integers."""
        return [self._fragments(text) if self.in_fragments and not any(token in text for token in self.added)
                else np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, "<u4").tobytes()
                for text in texts]

    def forget_latest(self) -> None:
        """Keep half of what may be remembered: the fragments that came first, as frequent ones do."""
        while len(self) > REMEMBERED // 2:
            self.popitem()

    def forget(self) -> None:
        """Free memory of a worker that may go on to other work."""
        self.forget_latest()
        release_memory()

    def _fragments(self, text: bytes) -> bytes:
        found, start = [], 0
        for at in range(0, len(text), CUT_BYTES):
            # Each byte and the next, read as one number; the last byte has none.
            pairs = np.ndarray(min(CUT_BYTES, len(text) - 1 - at), ">u2", text, at, 1)
            ends = (np.flatnonzero(self.cut[pairs]) + (at + 1)).tolist()
            found += map(self.__getitem__, [text[a:b] for a, b in zip([start, *ends], ends)])
            start = ends[-1] if ends else start
        if start < len(text):
            found.append(self[text[start:]])
        return b"".join(found)


@lru_cache(maxsize=2)
def fragment_encoder(tokenizer_json: str) -> FragmentEncoder:
    """The encoder of this Python worker, kept from task to task.

    Spark runs a task per core, so the tokenizer starts no threads of its own.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return FragmentEncoder(tokenizer_json)


def forget_encoders() -> None:
    """Free the memory of this Python worker's encoders, once it has other work; they are made again when needed."""
    fragment_encoder.cache_clear()
    release_memory()


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encoded(docs: DataFrame, tokenizer_file: str, text_column: str = "text") -> DataFrame:
    """Encode whole texts: ``doc``, a struct of the other columns of ``docs``, and ``ids``, an array.

    ``tokenizer_file`` is a path on the driver; its content travels with the job.  Null and
    empty texts have no ids.  An empty table gives an empty result.
    """
    vocabulary = _read(tokenizer_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = fragment_encoder(vocabulary)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                found = encoder.encode([text or b"" for text in part.column(1).to_pylist()])
                ends = np.cumsum([0, *(len(ids) // 4 for ids in found)])
                ids = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(found))])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)], ["doc", "ids"])
        encoder.forget()

    others = [docs[c] for c in docs.columns if c.lower() != text_column.lower()]
    rows = docs.select(F.struct(*others).alias("doc"), docs[text_column].cast("binary").alias("text"))
    # Not a function of a column: Spark would call it again wherever the ids are used.
    return rows.mapInArrow(encode, rows.select("doc", F.lit(None).cast("array<int>").alias("ids")).schema)


def decoded(ids: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``text`` to rows with an array ``ids`` of a byte-level vocabulary; special tokens are spelled out.

    Bytes that are no UTF-8 become U+FFFD.  Null and empty arrays give an empty text, and ids
    that the vocabulary lacks give nothing.
    """
    tokens = pa.array([*token_bytes(Tokenizer.from_str(_read(tokenizer_file))), b""], pa.binary())

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        found = pc.fill_null(rows.flatten(), -1).to_numpy(zero_copy_only=False)
        pieces = tokens.take(pa.array(np.where((found < 0) | (found >= len(tokens)), len(tokens) - 1, found)))
        sizes = pc.fill_null(pc.list_value_length(rows), 0).to_numpy()
        ends = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
        texts = pc.binary_join(pa.ListArray.from_arrays(ends, pieces), b"")
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([text.decode("utf-8", "replace") for text in texts.to_pylist()], pa.string())

    return ids.withColumn("text", decode("ids"))


def round_trip_report(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Number and digest of every document's token ids, and digest of the text that they decode to."""
    both = decoded(encoded(docs.select("doc_id", "text"), tokenizer_file), tokenizer_file)
    return both.select("doc.doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2("text", 256).alias("decoded_sha256"))
