"""Small tables with odd rows, made up for these tests, against brute force or a round trip."""
import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

import corpus_pipeline
from basketry.llm import (bpe, contamination, embeddings, mixing, passages, preferences, quality, scoring, simhash,
                          token_files, warc)
from basketry.llm.bk_tree import BKForest
from basketry.llm.bwt import repeated_starts, sorted_places

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()
LONG = " ".join(WORDS[i * 7 % 19] + str(i) for i in range(400))
TEXTS = [None, "", "  \n", "one", LONG, LONG, LONG + " end", "Ünïcode — text <|endoftext|> x", "pre " + LONG[500:1200], "a" * 500]


@pytest.fixture(scope="module")
def docs(spark):
    """Null, empty, long and repeated texts, and columns named like those the operators add."""
    rows = [(i, text, ["s1", None, "s2"][i % 3], "x", 1.5) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, key string, kept double").coalesce(2)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(4, 1), (5, 1), (9, 0), (9, 1), (None, 1), (6, None)], "doc_id long, quality int")


@given(st.integers(1, 32), st.lists(st.integers(0, 2**32 - 1), max_size=50))
@settings(max_examples=100, deadline=None)
def test_packed_ids_come_back(bits, ids):
    ids = np.array(ids, np.uint64) % (1 << bits)
    assert token_files.unpack_ids(token_files.pack_ids(ids, bits), len(ids), bits).tolist() == ids.tolist()


def test_any_range_of_a_segment_is_readable():
    ids = np.arange(1000) % 300
    found = token_files.Segment(memoryview(token_files.segment_bytes(0, 0, 9, [7, None], [400, 600], ids, block_ids=64)))
    assert found.ids(63, 130).tolist() == ids[63:130].tolist() and found.ids().tolist() == ids.tolist()
    assert found.has_id.tolist() == [True, False]


def test_token_files_hold_what_the_tokenizer_gives(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, start = Tokenizer.from_file(path), 0
    found = {row.doc_id: row for row in token_files.token_digests(docs, path).collect()}
    for doc_id, text in enumerate(TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert tuple(found[doc_id]) == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_a_worker_that_reads_token_files_keeps_no_encoder(docs, tmp_path):
    """Workers that wrote the files read them next, and their encoders would add to the memory of that."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        vocabulary = file.read()

    def encoders(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([bpe.fragment_encoder.cache_info().currsize] * len(batch))], ["n"])

    def encode(batches):
        bpe.fragment_encoder(vocabulary)
        yield from batches

    token_files.write_token_files(docs, f"{tmp_path}/ids", path, 2)
    found = token_files.read_token_files(docs.sparkSession, f"{tmp_path}/ids")
    # Every worker gets an encoder; those that read the few files free theirs.
    spark = docs.sparkSession
    spark.range(0, 64, 1, 64).mapInArrow(encode, "id long").count()
    before = spark.range(0, 64, 1, 64).mapInArrow(encoders, "n long").agg({"n": "sum"}).first()[0]
    assert found.count() == len(TEXTS)
    assert spark.range(0, 64, 1, 64).mapInArrow(encoders, "n long").agg({"n": "sum"}).first()[0] < before


@given(st.lists(st.lists(st.integers(5, 7), max_size=25), min_size=1, max_size=4), st.integers(1, 6))
@settings(max_examples=150, deadline=None)
def test_interval_search_finds_every_repeated_string(parts, length):
    symbols = np.array([x for i, part in enumerate(parts) for x in (*part, i)])
    seen = Counter(tuple(symbols[i:i + length]) for i in range(len(symbols) - length + 1))
    wanted = [i + length <= len(symbols) and seen[tuple(symbols[i:i + length])] > 1 for i in range(len(symbols))]
    assert repeated_starts(symbols, length).tolist() == wanted


def test_equal_values_are_sorted_by_place():
    values, places = sorted_places(np.array([7, 2, 7, 0, 2, 2]))
    assert values.tolist() == [0, 2, 2, 2, 7, 7] and places.tolist() == [3, 1, 4, 5, 0, 2]


def test_a_frequent_short_string_links_nothing_but_longer_passages(spark):
    """A line of 40 bytes, made up for the test, in texts that differ around it; few share more."""
    rng, line = np.random.default_rng(13), "all rights are reserved by their owners."
    words = lambda n: " ".join(rng.choice(WORDS, n))
    shared = words(50)
    texts = [f"{words(60)} {line} {shared if i % 20 == 0 else words(50)} {line} {words(9)}" for i in range(200)]
    check_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), texts)


def test_repeated_passages_against_all_windows(docs):
    check_passages(docs, TEXTS)


def check_passages(docs, texts):
    raw = [(text or "").encode() for text in texts]
    seen = Counter(text[i:i + 200] for text in raw for i in range(len(text) - 199))
    found = {row.doc_id: row for row in passages.passage_report(docs).collect()}
    for doc_id, text in enumerate(raw):
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 199):
            if seen[text[i:i + 200]] > 1:
                gone[i:i + 200] = True
        kept = bytes(b for b, cut in zip(text, gone) if not cut)
        assert (found[doc_id].n_removed, found[doc_id].kept_sha256) == (gone.sum(), hashlib.sha256(kept).hexdigest())


def test_trees_find_all_near_fingerprints():
    rng = np.random.default_rng(3)
    prints = np.unique(rng.integers(0, 2**12, 600, dtype=np.uint64))
    tree = np.repeat([0, 1], [len(prints) // 2, len(prints) - len(prints) // 2])
    found = {(int(a), int(b)) for x, y in BKForest(prints, tree).links(2, 5000) for a, b in zip(x, y)}
    assert found == {(i, j) for i in range(len(prints)) for j in range(i)
                     if tree[i] == tree[j] and (int(prints[i]) ^ int(prints[j])).bit_count() <= 2}


def test_simhash_groups(docs):
    found = {row.doc_id: row for row in simhash.fingerprint_report(docs).collect()}
    assert len(found) == len(TEXTS)
    assert [found[i].component_id for i in (0, 1, 2)] == [0, 0, 0] and found[1].fingerprint == "0" * 16
    assert found[5].component_id == 4 and found[3].component_id == 3


def test_contamination(spark, docs):
    items = [(1, " ".join(LONG.split()[20:60]).upper()), (2, "One"), (3, None), (None, "..."), (2, "One")]
    found = {row.doc_id: row for row in contamination.contamination_report(
        docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert (found[4].n_hit, found[4].n_items, found[4].contaminated) == (40, 1, True)
    assert (found[3].n_words, found[3].n_hit, found[3].items_sha256) == (1, 1, hashlib.sha256(b"2").hexdigest())
    assert found[0].n_words == 0 and not found[0].contaminated and not found[7].contaminated


def test_mixture_meets_its_targets(spark):
    rows = [(i, f"s{i % 4}" if i % 5 else None, i % 37) for i in range(2000)]
    found = mixing.mixed(spark.createDataFrame(rows, "doc_id long, source string, size long")).select(
        "doc.*", "target", "copies").toPandas()
    assert len(found) == 2000 and found["copies"].between(0, 2).all()
    found["taken"] = found["copies"] * found["size"]
    by = found.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"))
    assert (abs(by["taken"] - by["target"]) < 40).all()


def test_small_sources_meet_their_targets_too():
    draw = np.random.default_rng(5)
    for _ in range(200):
        sizes = np.unique(draw.integers(50, 1000, 10))
        group = pd.DataFrame({"source_no": 0, "size": sizes, "all": 1, "rate": draw.uniform(0.3, 1.7)})
        found = mixing.whole_copies(group, 2)
        copies = found["base"] * found["all"] + found["extra"]
        assert copies.between(0, 2).all() and (found["extra"] < found["all"]).all()
        assert abs((copies * found["size"]).sum() - (group["size"] * group["rate"]).sum()) <= sizes[:2].sum() / 2


def test_targets_reshare_what_full_sources_leave():
    assert mixing.source_targets([100, 100, 1000], [3, 1, 2], 1.5, 2) == pytest.approx([200, 200, 1400])
    assert mixing.source_targets([], [3, 1, 2], 1.5, 2) == []


def test_archives_keep_one_of_each_payload(spark):
    page = "<p>é</p>" * 200
    rows = [(1, "http://a/\r\nx", page), (5, None, page), (3, "http://b", page), (4, "http://c", "small\r\n\r\nWARC/1.1"),
            (6, "http://d", "small\r\n\r\nWARC/1.1"), (7, "http://e", None)]
    found = {row.page_id: row for row in warc.archive_report(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {i: row.refers_to for i, row in found.items()} == {1: 5, 3: 5, 4: None, 5: None, 6: None, 7: None}
    assert all(row.payload_digest == hashlib.sha1((html or "").encode()).hexdigest() and
               row.payload_bytes == len((html or "").encode()) for i, _, html in rows for row in [found[i]])


def test_preference_pairs(spark):
    # Chat turns made up for the test.
    first, good, bad = ("user", "hi <|im_end|>"), ("assistant", "hello"), ("assistant", None)
    rows = [(1, [first, good], [first, bad]), (2, [first], [first]), (3, None, [first])]
    turns = "array<struct<role:string,text:string>>"
    found = {row.conv_id: row for row in preferences.preference_examples(
        spark.createDataFrame(rows, f"conv_id long, chosen {turns}, rejected {turns}")).collect()}
    span = found[1].chosen_mask[0]
    assert found[1].prompt == "<|im_start|>user\nhi < |im_end|><|im_end|>\n" and found[1].prompt_turns == 1
    assert found[1].chosen[span.start:span.end] == "hello<|im_end|>" and len(found[1].rejected_mask) == 1
    assert found[2].chosen == found[2].rejected == "" and found[3].prompt == "" and found[3].rejected_mask == []


def test_vectors_link_by_cosine(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(60, 8))
    rows = [(i, (base[i % 60] + 0.02 * (i // 60) * rng.normal(size=8)).tolist()) for i in range(120)]
    odd = [(200, None), (201, [0.0] * 8), (202, [float("nan")] * 8), (203, [None] * 8), (204, []), (205, rows[0][1])]
    found = {row.vec_id: row for row in embeddings.embedding_report(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    sound = rows + [odd[-1]]
    unit = np.array([x for _, x in sound]) / np.linalg.norm([x for _, x in sound], axis=1)[:, None]
    wanted = (unit @ unit.T >= 0.9).sum(1) - 1
    got = np.array([found[i].n_links for i, _ in sound])
    assert (got <= wanted).all() and got.sum() >= 0.9 * wanted.sum() and found[205].component_id == 0
    assert all(found[i].n_links == 0 and found[i].kept for i in range(200, 205))


def test_quality_and_language_model_scores_take_odd_rows(docs, labels):
    assert quality.quality_report(docs, labels).count() == len(TEXTS)
    found = {row.doc_id: row for row in scoring.scoring_report(docs, labels).collect()}
    assert len(found) == len(TEXTS) and found[0].score == 0 and found[6].n_tokens == 401
    assert quality.quality_report(docs, labels.limit(0)).where("log_weight != 0").count() == 0


def test_language_model_scores_against_plain_counts(spark, monkeypatch):
    """More words and pairs than fit a small table of counts, in several chunks."""
    monkeypatch.setattr(scoring, "CHUNK_BYTES", 1 << 20)
    rng = np.random.default_rng(7)
    texts = [[f"w{x}" for x in np.where(rng.random(1000) < 0.5, rng.zipf(1.5, 1000) % 1000, rng.integers(10**9, size=1000))]
             for _ in range(400)]
    good = range(0, 400, 3)
    single, before, pairs = ([Counter(), Counter()] for _ in range(3))
    for i, text in enumerate(texts):
        for model in (0, 1) if i in good else (1,):
            single[model].update(text)
            before[model].update(["", *text])
            pairs[model].update(zip(["", *text], text))
    found = {row.doc_id: row for row in scoring.scoring_report(
        spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string"),
        spark.createDataFrame([(i, 1) for i in good], "doc_id long, quality int")).collect()}
    for i in (0, 1, 398, 399):
        text, wanted = texts[i], []
        own = Counter(["", *text]), Counter(zip(["", *text], text))
        for model in (0, 1):
            counted = model == 1 or i in good
            left = lambda counts, of, mine: counts[of] - mine[of] * counted
            total = single[model].total() - len(text) * counted
            wanted.append(-np.mean([np.log(
                (left(pairs[model], (a, b), own[1]) + scoring.BACKOFF * (
                    (1 - scoring.UNSEEN) * left(single[model], b, own[0]) / total + scoring.UNSEEN / len(before[1])))
                / (left(before[model], a, own[0]) + scoring.BACKOFF)) for a, b in zip(["", *text], text)]))
        assert (found[i].target_loss, found[i].background_loss) == pytest.approx(wanted)


def test_small_counts_take_about_a_byte():
    counts = [np.random.default_rng(i).geometric(0.5, 1000).astype("<i8") for i in range(3)] + [np.empty(0, "<i8")]
    small = scoring._small(counts)
    assert small.nbytes < 1.2 * 3000
    assert scoring._joined(pa.chunked_array([small]), "<i8").tolist() == np.concatenate(counts).tolist()


def test_target_model_counts_every_good_text(docs, labels, monkeypatch):
    wanted = scoring.scoring_report(docs, labels).orderBy("doc_id").collect()
    monkeypatch.setattr(quality, "LABELLED_ROWS", 1)
    assert scoring.scoring_report(docs, labels).orderBy("doc_id").collect() == wanted


def test_quality_of_held_out_documents(spark, small_folder):
    """Documents whose labels the fit did not see are kept if good and dropped if bad."""
    labels = spark.read.parquet(f"{small_folder}/../sf0.01/labels.parquet")
    rows = quality.quality_report(spark.read.parquet(f"{small_folder}/../sf0.01/documents.parquet"),
                                  labels.where("doc_id % 2 = 0"))
    held = rows.join(labels.where("doc_id % 2 = 1"), "doc_id").toPandas()
    assert (held["kept"] == (held["quality"] == 1)).mean() > 0.97


def test_quality_filter_loses_no_clean_document(spark, small_folder, monkeypatch):
    rng = np.random.default_rng(11)
    alike = spark.createDataFrame([(i, " ".join(rng.choice(WORDS, 12))) for i in range(400)], "doc_id long, text string")
    monkeypatch.setattr(corpus_pipeline, "read", lambda *_: spark.createDataFrame(
        [(i, 1) for i in range(0, 400, 3)], "doc_id long, quality int"))
    assert corpus_pipeline.keep_good(spark, alike, "").count() == 400

    labels = spark.read.parquet(f"{small_folder}/../sf0.01/labels.parquet")
    monkeypatch.setattr(corpus_pipeline, "read", lambda *_: labels.where("doc_id % 2 = 0"))
    docs = spark.read.parquet(f"{small_folder}/../sf0.01/documents.parquet")
    kept = {row.doc_id for row in corpus_pipeline.keep_good(spark, docs, "").select("doc_id").collect()}
    held = labels.where("doc_id % 2 = 1").toPandas()
    assert set(held["doc_id"][held["quality"] == 1]) <= kept
    assert held["doc_id"][held["quality"] == 0].isin(kept).mean() < 0.05


def test_empty_tables(spark, docs, labels):
    none = docs.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for found in (token_files.token_digests(none, path), quality.quality_report(none, labels), passages.passage_report(none),
                  simhash.fingerprint_report(none), contamination.contamination_report(none, benchmark),
                  mixing.mixture_report(none), scoring.scoring_report(none, labels),
                  warc.archive_report(spark.createDataFrame([], "page_id long, url string, html string")),
                  embeddings.embedding_report(spark.createDataFrame([], "vec_id long, embedding array<double>"))):
        assert found.count() == 0


def test_workers_keep_no_words_after_weighing(docs, labels):
    """Workers go on to other work, and what they remember of the last adds to its memory."""
    assert quality.weighed(docs, labels).select("log_weight").collect()

    def remembered(batches):
        for _ in batches:
            yield pa.RecordBatch.from_arrays([pa.array([len(quality._hashes)])], ["n"])

    assert {row.n for row in docs.sparkSession.range(0, 8, 1, 8).mapInArrow(remembered, "n long").collect()} == {0}
