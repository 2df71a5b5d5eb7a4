"""Encoding in fragments against the tokenizer itself."""
import json
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from basketry.llm.bpe import FragmentEncoder, decoded, encoded, fragment_encoder

# Pieces, made up for the test, at which the tokenizer's own splitting is delicate.
PIECES = ["'", "s", "t", "re", "'ll", " ", "  ", "\n", "\t", " ", "　", " ", "a", "B", "1", "²", "é", "ß", "—", "©", "Ж", "字",
          "🙂", "!", "́", "<|endoftext|>", "Δ", "x'stuff"]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def vocabulary(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as file:
        return file.read()


@given(st.one_of(st.lists(st.sampled_from(PIECES), max_size=12).map("".join), st.text(max_size=20)))
@settings(max_examples=1000, deadline=None)
def test_fragments_give_the_ids_of_the_whole_text(vocabulary, text):
    encoder = fragment_encoder(vocabulary)
    assert np.frombuffer(encoder.encode([text.encode()])[0], "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_a_seam_between_parts_of_a_long_text_changes_nothing(vocabulary, monkeypatch):
    monkeypatch.setattr("basketry.llm.bpe.CUT_BYTES", 7)
    text = "it's a long, long text — é字 with 12 parts\n\n and more  " * 5
    encoder = FragmentEncoder(vocabulary)
    assert np.frombuffer(encoder.encode([text.encode()])[0], "<u4").tolist() == encoder.tokenizer.encode(text).ids


def test_frequent_fragments_stay_remembered(vocabulary, monkeypatch):
    monkeypatch.setattr("basketry.llm.bpe.REMEMBERED", 8)
    encoder = FragmentEncoder(vocabulary)
    text = " early," + "".join(f" {'abcdefghij'[i] * 3}é\nword" for i in range(10))
    assert np.frombuffer(encoder.encode([text.encode()])[0], "<u4").tolist() == encoder.tokenizer.encode(text).ids
    assert b" early" in encoder and len(encoder) <= 8


def test_words_of_one_token_share_its_packed_id(vocabulary):
    encoder = FragmentEncoder(vocabulary)
    assert encoder[b" the"] is encoder.packed[encoder.tokenizer.encode(" the").ids[0]]


def test_truncation_and_other_splitters_are_left_out_of_fragments(vocabulary):
    settings_ = json.loads(vocabulary)
    settings_["truncation"] = {"direction": "Right", "max_length": 2, "strategy": "LongestFirst", "stride": 0}
    settings_["pre_tokenizer"]["add_prefix_space"] = True
    encoder = FragmentEncoder(json.dumps(settings_))
    assert not encoder.in_fragments
    assert len(encoder.encode([b"one two three four"])[0]) == 16


def test_texts_come_back(spark, tokenizer_file):
    texts = [None, "", "x" * 3000, "it's — 字🙂 <|endoftext|>  \n", "same", "same"]
    docs = spark.createDataFrame([(i // 2, text, 1) for i, text in enumerate(texts)], "doc_id long, text string, ids int")
    found = encoded(docs, tokenizer_file)
    rows = decoded(found, tokenizer_file).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    assert sorted((row.doc.doc_id, row.ids, row.text) for row in rows) == sorted(
        (i // 2, tokenizer.encode(text or "").ids, text or "") for i, text in enumerate(texts))
    assert encoded(docs.limit(0), tokenizer_file).collect() == []


def test_broken_and_unknown_ids_decode(spark, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    half = tokenizer.encode("字").ids[:1]
    rows = spark.createDataFrame([(half,), (None,), ([999999],)], "ids array<int>")
    assert [row.text for row in decoded(rows, tokenizer_file).collect()] == [tokenizer.decode(half), "", ""]
