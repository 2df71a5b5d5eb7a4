"""Mixing sources to target weights by entropy balancing.

Each source is to contribute a target number of words.  Among all ways to give
documents a rate between 0 and ``max_copies`` that meet the targets, entropy
balancing takes the one nearest to equal rates.  Its convex dual has one number
per source, the tilt t, and the rate of a document of x words is

    max_copies * w / (w + max_copies - 1),   w = exp(t * x / mean size),

an exponential tilt of the odds.  Newton steps over all documents find t; the
rates are then rounded to whole copies.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.llm.storage import stored

#: Rows that one group of the rounding step has on average at most.
GROUP_ROWS = 1_000_000


def word_count(text: F.Column) -> F.Column:
    """Number of runs of characters other than white space; null counts 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: list[int], weights: Sequence[float], share: float, max_copies: float) -> list[float]:
    """Words each source should give: by weight, but at most ``max_copies`` times its size.

    What a full source cannot take goes to the others by weight, until none is above
    its limit.  ``sizes`` are in source order and the weights repeat along them.
    """
    limit = np.array(sizes, float) * max_copies
    weight = np.array([weights[i % len(weights)] for i in range(len(sizes))], float)
    goal, target, free = min(share * sum(sizes), limit.sum()), np.zeros(len(sizes)), limit > 0
    while free.any():
        level = (goal - limit[~free].sum()) / weight[free].sum()
        full = free & (weight * level >= limit)
        target = np.where(free, weight * level, limit)
        if not full.any():
            break
        free &= ~full
        target = np.where(free, target, limit)
    return target.tolist()


def _per_source(spark: SparkSession, columns: dict[str, list], schema: str) -> DataFrame:
    """A row per source; unlike rows given as Python lists, an Arrow table needs no Python workers."""
    return spark.createDataFrame(pa.table(columns), schema)


def _rate(tilt: F.Column, relative_size: F.Column, max_copies: float) -> F.Column:
    odds = F.exp(F.least(tilt * relative_size, F.lit(500.0)))
    return max_copies * odds / (odds + (max_copies - 1))


def solve_tilts(cells: DataFrame, targets: dict[int, float], mean_size: float, max_copies: float,
                tolerance: float = 1e-9) -> dict[int, float]:
    """Newton iterations on the dual, all sources in one aggregate per step.

    ``cells`` has ``source_no``, ``size`` and ``n``, the documents of that size.  A step
    that leaves the bracket known to hold the root is replaced by its middle.
    """
    spark = cells.sparkSession
    tilts = dict.fromkeys(targets, 0.0)
    low, high = dict.fromkeys(targets, -math.inf), dict.fromkeys(targets, math.inf)
    x = F.col("size") / F.lit(mean_size)
    rate = _rate(F.col("tilt"), x, max_copies)
    open_sources = set(targets)
    while open_sources:
        now = _per_source(spark, {"source_no": sorted(open_sources), "tilt": [tilts[k] for k in sorted(open_sources)]},
                          "source_no int, tilt double")
        sums = cells.join(F.broadcast(now), "source_no").groupBy("source_no").agg(
            F.sum(F.col("n") * F.col("size") * rate),
            F.sum(F.col("n") * F.col("size") * x * rate * (1 - rate / max_copies))).collect()
        for k, words, slope in sums:
            off = targets[k] - words
            if abs(off) <= tolerance * targets[k] + 1e-6:
                open_sources.discard(k)
                continue
            (low if off > 0 else high)[k] = tilts[k]
            step = tilts[k] + off / slope if slope > 0 else math.copysign(math.inf, off)
            if not low[k] < step < high[k] or abs(step - tilts[k]) > 64:
                step = ((low[k] + high[k]) / 2 if math.isfinite(low[k] + high[k])
                        else tilts[k] + math.copysign(max(1.0, abs(tilts[k])), off))
            if step == tilts[k] or abs(step) > 1e9:
                open_sources.discard(k)
            tilts[k] = step
    return tilts


def whole_copies(sizes: pd.DataFrame, max_copies: int) -> pd.DataFrame:
    """Round one source's rates to whole copies; one row per distinct size of its documents.

    From large to small, each size takes the number of copies that brings the words taken
    so far nearest to the words due so far, so that only the smallest documents' error is left.
    """
    sizes = sizes.sort_values("size", ascending=False)
    due = taken = 0.0
    base, extra = [], []
    for size, n, rate in zip(sizes["size"].tolist(), sizes["all"].tolist(), sizes["rate"].tolist()):
        due += size * n * rate
        copies = min(n * max_copies, max(0, round((due - taken) / size)))
        taken += size * copies
        base.append(copies // n)
        extra.append(copies % n)
    return sizes[["source_no", "size", "all"]].assign(base=base, extra=extra)


def mixed(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, max_copies: int = 2,
          source_column: str = "source", size_column: str = "size", id_column: str = "doc_id") -> DataFrame:
    """Decide how many copies of each document a mixture of ``share`` times all words takes.

    Returns ``doc``, a struct of all columns of a row of ``docs`` (so no name can clash);
    ``source_size`` and ``target``, the words its source has and should give; and ``copies``,
    0 to ``max_copies``.  ``weights`` repeat along the sources in code-point order, null
    last as a source of its own.  A document of null or zero size counts 0 words and is
    kept once.  Equal input gives equal copies: ids, not chance, decide between documents
    of one size; rows with equal ids and sizes may stand for each other.  An empty table
    gives an empty result.

    Only one row per source reaches the driver.  Rates depend on size alone, so Newton runs
    over counts of documents per source and size, and :func:`whole_copies` rounds them.
    """
    spark = docs.sparkSession
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), F.col(source_column).alias("source"),
                       F.coalesce(F.col(size_column), F.lit(0)).cast("long").alias("size"),
                       F.xxhash64(F.col(id_column)).alias("draw"))
    counted = rows.select("source", "size", "draw")
    sources = counted.groupBy("source").agg(F.sum("size"), F.count(F.lit(1))).collect()
    sources.sort(key=lambda row: (row[0] is None, (row[0] or "").encode()))
    sizes, n_rows = [row[1] for row in sources], sum(row[2] for row in sources)
    goals = source_targets(sizes, weights, share, max_copies)
    numbered = _per_source(spark, {"source_no": list(range(len(goals))), "source": [row[0] for row in sources],
                                   "source_size": sizes, "target": goals},
                           "source_no int, source string, source_size long, target double")
    slices = n_rows // GROUP_ROWS + 16

    def placed(frame: DataFrame) -> DataFrame:
        return (frame.withColumn("slice", F.pmod("draw", F.lit(slices)).cast("int"))
                .withColumnRenamed("source", "own_source")
                .join(F.broadcast(numbered), F.col("own_source").eqNullSafe(F.col("source"))).drop("own_source", "source"))

    cells = stored(placed(counted.where("size > 0")).groupBy("source_no", "size", "slice")
                   .agg(F.count(F.lit(1)).alias("n")), "size-counts")
    mean_size = max(1.0, sum(sizes) / max(1, n_rows))
    partial = {k: goal for k, goal in enumerate(goals) if 0 < goal < max_copies * sizes[k] * (1 - 1e-12)}
    tilts = solve_tilts(cells.groupBy("source_no", "size").agg(F.sum("n").alias("n")), partial, mean_size, max_copies)
    tilted = _per_source(spark, {"source_no": list(range(len(goals))), "tilt": [tilts.get(k) for k in range(len(goals))]},
                         "source_no int, tilt double")
    rate = F.coalesce(_rate(F.col("tilt"), F.col("size") / F.lit(mean_size), max_copies), F.lit(float(max_copies)))
    by_size = cells.groupBy("source_no", "size").agg(F.sum("n").alias("all")).join(F.broadcast(tilted), "source_no")
    extra = by_size.withColumn("rate", rate).groupBy("source_no").applyInPandas(
        lambda group: whole_copies(group, max_copies), "source_no int, size long, all long, base int, extra long")
    earlier = Window.partitionBy("source_no", "size").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (cells.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
              .join(extra, ["source_no", "size"]).drop("n"))
    place = F.col("before") + F.row_number().over(Window.partitionBy("source_no", "size", "slice").orderBy("draw"))
    # Among the documents of one size, every all/extra-th takes one copy more.
    share = lambda k: F.floor(F.expr(f"cast({k} as decimal(19,0)) * extra / all"))
    return (placed(rows).join(starts, ["source_no", "size", "slice"], "left").withColumn("place", place)
            .select("doc", "source_size", "target",
                    F.coalesce(F.col("base") + share("place") - share("place - 1"), F.lit(1)).cast("int").alias("copies")))


def mixture_report(docs: DataFrame) -> DataFrame:
    """Words that a mixture of 150% of all words takes from each document, weights 3, 1, 2 repeating."""
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    return mixed(sized).select("doc.doc_id", "doc.size", "source_size", "target",
                               (F.col("copies") * F.col("doc.size")).alias("taken"))
