"""Find stretches of a text that repeat one sequence of words, and cut the repetitions.

A stretch of period p and at least 2p words holds two neighbours of any grid of step p,
and they are equal.  So all periods are searched with few comparisons, n/p for each p, and
each pair of equal neighbours is extended both ways as far as the text keeps its period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.recompression import Grammar

#: Bytes of text that are searched together; a longer text is searched alone.
SEARCH_BYTES = 2 << 20

_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _equal_neighbours(words: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of words equal to the word one period later, and the periods, on a grid for each period.

    ``reach[p - 1]`` is where texts end that can hold two periods of p words.
    """
    places, periods = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for period, end in enumerate(reach.tolist(), 1):
        grid = words[:end:period]
        found = np.flatnonzero(grid[1:] == grid[:-1])
        if len(found):
            places.append(found * period)
            periods.append(np.full(len(found), period))
    return np.concatenate(places), np.concatenate(periods)


def periodic_runs(words: np.ndarray, sizes: np.ndarray, least_length: int) -> tuple[np.ndarray, ...]:
    """All maximal periodic runs of texts that follow each other in ``words``, with ``sizes`` words each.

    A run keeps its smallest period for at least twice as long, and for ``least_length`` words.
    Returns the text, start, length and period of each, in this order.
    """
    order = np.argsort(-sizes, kind="stable")
    order = order[sizes[order] >= max(2, least_length)]
    if not len(order):
        return (np.empty(0, np.int64),) * 4
    # The longest text comes first, and a number of its own before and after each.
    begins = np.cumsum(sizes) - sizes
    held, n = sizes[order], len(order)
    starts = np.cumsum(held + 1) - held
    text = np.full(int(starts[-1] + held[-1]) + 1, -1)
    place = np.arange(held.sum()) - np.repeat(np.cumsum(held) - held, held)
    text[place + np.repeat(starts, held)] = words[place + np.repeat(begins[order], held)]
    text[np.append(starts - 1, len(text) - 1)] = int(words.max()) + 1 + np.arange(n + 1)

    long_enough = np.searchsorted(-held, -2 * np.arange(1, held[0] // 2 + 1), side="right")
    at, period = _equal_neighbours(text, (starts + held)[long_enough - 1])
    grammar = Grammar(text, int(held[0]))
    ahead = grammar.extensions(at, at + period)
    behind = grammar.mirrored().extensions(len(text) - at, len(text) - at - period)
    length = period + ahead + behind
    kept = np.flatnonzero((length >= 2 * period) & (length >= least_length))
    start, length, period = (at - behind)[kept], length[kept], period[kept]
    # A run is also found with multiples of its period; the smallest is first.
    rank = np.lexsort((period, length, start))
    start, length, period = start[rank], length[rank], period[rank]
    new = np.append(True, (np.diff(start) != 0) | (np.diff(length) != 0))[:len(start)]
    start, length, period = start[new], length[new], period[new]
    owner = np.searchsorted(starts, start, side="right") - 1
    which, start = order[owner], start - starts[owner]
    rank = np.lexsort((period, start, which))
    return which[rank], start[rank], length[rank], period[rank]


def _searched(texts: pa.Array, least_length: int) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Number of words, runs and the text without repetitions, of each text."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat, owner = split.flatten(), pc.list_parent_indices(split)
    filled = pc.not_equal(flat, "")
    flat, owner = flat.filter(filled), owner.filter(filled).to_numpy()
    sizes = np.bincount(owner, minlength=len(texts))
    begins = np.cumsum(sizes) - sizes
    words = flat.dictionary_encode().indices.to_numpy().astype(np.int64)
    which, start, length, period = periodic_runs(words, sizes, least_length)
    ends = lambda counts: pa.array(np.append(0, np.cumsum(counts)), pa.int32())
    runs = pa.ListArray.from_arrays(ends(np.bincount(which, minlength=len(texts))), pa.StructArray.from_arrays(
        [pa.array(start), pa.array(length), pa.array(period)], fields=list(_RUNS.value_type)))
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, begins[which] + start + period, 1)
    np.add.at(change, begins[which] + start + length, -1)
    kept = np.cumsum(change)[:-1] == 0
    left = pa.ListArray.from_arrays(ends(np.bincount(owner[kept], minlength=len(texts))), flat.filter(pa.array(kept)))
    return pa.array(sizes), runs, pc.binary_join(left, " ")


def without_repetitions(docs: DataFrame, least_length: int = 12, text_column: str = "text") -> DataFrame:
    """Find the periodic runs of whole texts and cut all but the first period of each.

    Words are what ASCII white space separates.  A run is a stretch of words that keeps its
    smallest period for at least twice as long, and for ``least_length`` words, and cannot be
    longer; runs may overlap.  Returns ``doc``, a struct of the columns of ``docs`` but the
    text; ``n_words``; ``runs`` by start and period, each with ``start``, ``length`` and
    ``period`` in words; and ``collapsed``, the words left, joined by single spaces.  Null,
    empty and blank texts have no words.  An empty table gives an empty result.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy())
            at = 0
            while at < len(batch):
                before = sizes[at - 1] if at else 0
                end = max(at + 1, int(np.searchsorted(sizes, before + SEARCH_BYTES, side="right")))
                part = batch.slice(at, end - at)
                yield pa.RecordBatch.from_arrays([part.column(0), *_searched(part.column(1), least_length)],
                                                 ["doc", "n_words", "runs", "collapsed"])
                at = end

    others = [docs[c] for c in docs.columns if c.lower() != text_column.lower()]
    rows = docs.select(F.struct(*others).alias("doc"), docs[text_column].cast("string").alias("text"))
    schema = rows.select("doc", F.lit(0).cast("long").alias("n_words"),
                         F.lit(None).cast("array<struct<start:long,length:long,period:long>>").alias("runs"),
                         F.col("text").alias("collapsed")).schema
    return rows.mapInArrow(search, schema)


def repetition_report(docs: DataFrame) -> DataFrame:
    """The periodic runs of every document: their number, the longest, and digests of all and of the text without them."""
    # The greatest of these is the longest run, then the first, then that of the smallest period.
    order = F.transform("runs", lambda run: F.struct(run.length.alias("length"), (-run.start).alias("start"), (-run.period).alias("period")))
    found = without_repetitions(docs.select("doc_id", "text")).withColumn("longest", F.array_max(order))
    line = lambda run: F.concat(run.start, F.lit(","), run.length, F.lit(","), run.period, F.lit("\n"))
    return found.select(
        "doc.doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        "longest.length", (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
