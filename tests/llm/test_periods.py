"""Periodic runs against a search of every period at every place."""
import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from basketry.llm.periods import periodic_runs, without_repetitions
from basketry.llm.recompression import Grammar


def every_run(words, least):
    """Start, length and smallest period of all runs of one text."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start >= period and end - start + period >= least:
                found.setdefault((start, end - start + period), period)
            start = max(end, start + 1)
    return sorted((start, period, length) for (start, length), period in found.items())


pieces = st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=6), st.integers(1, 6)), max_size=4)
texts = st.lists(pieces.map(lambda parts: [word for part, times in parts for word in part * times]), min_size=1, max_size=4)


@given(texts, st.sampled_from([2, 5, 12]))
@settings(max_examples=500, deadline=None)
def test_runs_are_those_of_the_full_search(found, least):
    got = periodic_runs(np.array(sum(found, []), np.int64), np.array([len(words) for words in found]), least)
    assert list(zip(*(x.tolist() for x in got))) == [
        (i, start, length, period) for i, words in enumerate(found) for start, period, length in every_run(words, least)]


@given(st.lists(st.integers(0, 1), min_size=2, max_size=60))
@settings(max_examples=200, deadline=None)
def test_extensions_agree_with_comparing_one_by_one(words):
    text = np.array([2, *words, 3])
    i, j = (x.ravel() for x in np.meshgrid(np.arange(len(text)), np.arange(len(text))))
    i, j = i[i < j], j[i < j]

    def alike(a, b):
        n = 0
        while b + n < len(text) and text[a + n] == text[b + n]:
            n += 1
        return n

    assert Grammar(text, len(words)).extensions(i, j).tolist() == [alike(a, b) for a, b in zip(i, j)]


def test_odd_texts(spark):
    # A line that is said over and over, made up for the test, with more than one kind of white space.
    chant = "row row row\tyour boat\n" * 2000
    rows = [(1, None), (1, ""), (2, " \n "), (3, "no repeats here"), (4, chant), (4, chant), (None, "la " * 12 + "end")]
    docs = spark.createDataFrame([(i, text, "x") for i, text in rows], "doc_id long, Text string, runs string")
    found = without_repetitions(docs)
    got = sorted((row.doc.doc_id or 0, row.n_words, [tuple(run) for run in row.runs], row.collapsed) for row in found.collect())
    assert got == [(0, 13, [(0, 12, 1)], "la end"), (1, 0, [], ""), (1, 0, [], ""), (2, 0, [], ""), (3, 3, [], "no repeats here"),
                   *[(4, 10000, [(0, 10000, 5)], "row row row your boat")] * 2]
    assert without_repetitions(docs.limit(0)).collect() == []
