"""Draws by resemblance, against the same sums in plain Python; all rows are made up."""
import hashlib
import math
import re
from collections import Counter
from zlib import crc32

from basketry.llm.target_sampling import drawn_like

SUBJECTS = ["the River bends", "a valley sleeps, cold", "Größe 12 zählt", "one"]
TEXTS = [None, "", " .,; ", "one two", *(f"{SUBJECTS[i % 4]} — " + " ".join(f"w{i * k % 37}" for k in range(5 + i)) for i in range(60)),
         "again and " * 4000, "tie " * 30, "tie " * 30]


def buckets(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [crc32(" ".join(words[i:i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def expected(rows, targets, percent):
    found = {i: buckets(text) for i, text in rows}
    ours, theirs = (Counter(b for _, held in x for b in held) for x in (found.values(), map(buckets, targets)))
    gain = lambda b: math.floor(1000 * math.log((theirs[b] + 1) * (ours.total() + 10000) / ((ours[b] + 1) * (theirs.total() + 10000))))
    out = {}
    for i, (_, held) in found.items():
        u = (int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        weight = sum(map(gain, held))
        out[i] = [len(held), weight, weight + math.floor(-1000 * math.log(-math.log(u))), None]
    able = sorted((i for i in found if found[i][0] >= 20), key=lambda i: (-out[i][2], i))
    for rank, i in enumerate(able[:len(able) * percent // 100], 1):
        out[i][3] = rank
    return {i: tuple(x) for i, x in out.items()}


def test_weights_scores_and_ranks(spark):
    # Columns named like those that are added.
    docs = spark.createDataFrame([(i, text, i, "x") for i, text in enumerate(TEXTS)], "doc_id long, TEXT string, rank int, runs string")
    targets = [None, "the river bends again", "GRÖSSE 12 zählt"]
    found = drawn_like(docs, spark.createDataFrame([(t,) for t in targets], "text string"), percent=30)
    got = {row.doc.doc_id: tuple(row)[1:] for row in found.collect()}
    assert got == expected(enumerate(TEXTS), targets, 30)
    assert found.select("doc.*").columns == ["doc_id", "rank", "runs"]


def test_repeated_and_missing_ids_keep_every_row(spark):
    docs = spark.createDataFrame([(1, "a b " * 20), (1, "a b " * 20), (None, "c " * 30)], "doc_id long, text string")
    rows = drawn_like(docs, docs, percent=100).collect()
    assert sorted(row["rank"] for row in rows) == [1, 2, 3]
    assert len({row.score for row in rows if row.doc.doc_id == 1}) == 1


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert drawn_like(docs, docs).collect() == []
