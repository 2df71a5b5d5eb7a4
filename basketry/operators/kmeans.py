"""K-means on customer features that is reproducible and exactly converged.

Two ways to start, one way to finish:

* ``method="quantile"`` (default) starts from k bands of equal size cut at
  exact positions in monetary order;
* ``method="mllib"`` starts from :class:`pyspark.ml.clustering.KMeans`
  (k-means|| initialisation, fixed seed) fitted on points pinned in the
  shared checkpoint folder, so the same data always gives the same start.

Both then run Lloyd steps until no centre moves.  A step assigns every point
to its nearest centre (ties to the lower number) inside ``mapInPandas`` with
NumPy -- the centres travel with the task closure, so nothing is recompiled
from step to step -- and adds each cluster's points up there, so only k
rows per group and batch leave the task.  Points carry a ``group`` id and
every group is a separate fit: a sweep over k = 2..10 (one group per k, all
sharing one stored copy of the points) or one fit per saved date range all
advance in the same job per step.  Feature sums are exact, so centres do not depend
on partition order and reruns agree bit for bit.  At the end every point is
nearest to the mean of its own cluster (the convergence law holds exactly),
and clusters are renumbered by ascending mean monetary, then frequency, then
recency.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.session import reliable_checkpoint

RAW_FEATURES = ["recency", "frequency", "monetary"]
SCALED_FEATURES = ["recency_scaled", "frequency_scaled", "monetary_scaled"]
ORDER_FEATURES = ["monetary", "frequency", "recency"]
KEEP = ["recency", "frequency", "monetary"]

_EXACT = "decimal(38,10)"
_PLACES = 10 ** 10


@dataclass
class Clustering:
    """A fitted partition: labelled points and inertia."""

    labelled: DataFrame
    inertia: float
    k: int
    steps: int
    #: The points of all groups fitted together, with ``group``, ``k`` and ``cluster``.
    shared: DataFrame | None = None


def _nearest(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centre (first on ties) and squared distance to it, per row of ``x``."""
    d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(-1)
    lab = d.argmin(1)
    return lab.astype(np.int32), d[np.arange(len(x)), lab]


def _schema(points: DataFrame, cols: list[str]) -> str:
    types = dict(points.dtypes)
    return ", ".join(f"`{c}` {types[c]}" for c in cols)


#: Group id of points that belong to every group (one stored copy serves all k of a sweep).
EVERY_GROUP = -1


def _by_group(pdf: pd.DataFrame, centres: dict[int, np.ndarray]):
    """Pair each group's points in a batch with that group's centres.

    Rows of ``EVERY_GROUP`` join every group; each part is labelled with the
    group it is assigned for.
    """
    groups = pdf["group"].to_numpy()
    shared = groups == EVERY_GROUP
    for g, c in centres.items():
        mask = shared | (groups == g)
        if mask.any():
            part = pdf[mask].copy()
            part["group"] = np.int64(g)
            yield part, c


def _of_group(group: int) -> Column:
    return (F.col("group") == group) | (F.col("group") == EVERY_GROUP)


def _step(points: DataFrame, features: list[str], state: dict[int, list[list[float]]]) -> dict:
    """One assignment + update for every group at once: exact mean per (group, cluster).

    Tasks assign their points with NumPy and send one row of sums per cluster and batch.
    Each value is added as a whole number and ten decimal places, so no order of adding
    changes a mean.
    """
    centres = {g: np.asarray(c, dtype=np.float64) for g, c in state.items()}
    columns = [f"sum_{i}" for i in range(2 * len(features))]

    def add(batches):
        for pdf in batches:
            for part, c in _by_group(pdf, centres):
                x = part[features].to_numpy(dtype=np.float64)
                lab, _ = _nearest(x, c)
                whole = np.floor(x)
                sums = np.zeros((len(c), len(columns)), np.int64)
                np.add.at(sums, lab, np.hstack([whole, np.rint((x - whole) * _PLACES)]).astype(np.int64))
                out = pd.DataFrame(sums, columns=columns)
                out.insert(0, "group", part["group"].iat[0])
                out.insert(1, "cluster", np.arange(len(c), dtype=np.int32))
                out.insert(2, "n", np.bincount(lab, minlength=len(c)))
                yield out[out["n"] > 0]

    schema = "group long, cluster int, n long, " + ", ".join(f"{c} long" for c in columns)
    sums = (points.select("group", *features).mapInPandas(add, schema).groupBy("group", "cluster")
            .agg(F.sum("n").alias("n"), *[F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in columns]))
    out: dict[int, dict[int, list[float]]] = {g: {} for g in state}
    for row in sums.collect():
        whole, places = ([int(row[c]) for c in half] for half in (columns[:len(features)], columns[len(features):]))
        out[row["group"]][row["cluster"]] = [float(Fraction(w * _PLACES + p, row["n"] * _PLACES)) for w, p in zip(whole, places)]
    return out


def lloyd(points: DataFrame, features: list[str], starts: dict[int, list[list[float]]],
          max_steps: int | None = None, until_stable: bool = True):
    """Lloyd steps for several groups together; an emptied cluster keeps its centre.

    With ``until_stable`` a group stops as soon as its centres stop changing;
    otherwise every group runs exactly ``max_steps`` steps.  A group still
    moving after a given ``max_steps`` is an error.  Returns the
    final centres, the number of steps, and per group the clusters left
    empty by the last assignment.
    """
    state = {g: [list(c) for c in cs] for g, cs in starts.items()}
    empty: dict[int, list[int]] = {g: [] for g in state}
    active = dict(state)
    steps = 0
    while active and (max_steps is None or steps < max_steps):
        means = _step(points, features, active)
        steps += 1
        still = {}
        for g, centres in active.items():
            new = [means[g].get(i, centres[i]) for i in range(len(centres))]
            empty[g] = [i for i in range(len(centres)) if i not in means[g]]
            if until_stable and new == centres:
                continue
            state[g] = new
            still[g] = new
        active = still
    if until_stable and active:
        raise RuntimeError(f"k-means did not converge within {max_steps} steps")
    return state, steps, empty


def label_points(points: DataFrame, features: list[str], state: dict[int, list[list[float]]],
                 pin: bool = True, moved: dict[int, dict[int, int]] | None = None) -> DataFrame:
    """Every point of a fitted group with ``cluster`` (nearest final centre) and ``d2``.

    ``moved`` names, per group, customers that go to another centre at the same distance.
    """
    moved = moved or {}
    centres = {g: np.asarray(c, dtype=np.float64) for g, c in state.items()}
    cols = points.columns

    def label(batches):
        for pdf in batches:
            parts = []
            for part, c in _by_group(pdf, centres):
                lab, d2 = _nearest(part[features].to_numpy(dtype=np.float64), c)
                out = part.copy()
                others = moved.get(int(part["group"].iat[0]))
                if others:
                    lab = part["customer_id"].map(others).fillna(pd.Series(lab, part.index)).astype("int32").to_numpy()
                out["cluster"] = lab
                out["d2"] = d2
                parts.append(out)
            if parts:
                yield pd.concat(parts, ignore_index=True)

    labelled = points.mapInPandas(label, _schema(points, cols) + ", cluster int, d2 double")
    return reliable_checkpoint(labelled) if pin else labelled


def _reseed(points: DataFrame, features: list[str], group: int, centres: list[list[float]],
            empty: list[int]) -> tuple[list[list[float]], dict[int, int]]:
    """Move empty clusters' centres onto the points farthest from their own centres.

    If every point lies on a centre, there are fewer distinct points than clusters.  Then the
    customers who share a point are split instead: returns who goes to which empty cluster.
    Its centre moves out of reach, so that it gets nobody else.
    """
    labelled = label_points(points.filter(_of_group(group)), features, {group: centres}, pin=False)
    far = (labelled.filter("d2 > 0").orderBy(F.col("d2").desc(), F.col("customer_id").asc())
           .limit(len(empty)).collect())
    fixed = [list(c) for c in centres]
    for i, row in zip(empty, far):
        fixed[i] = [float(row[f]) for f in features]
    if far:
        return fixed, {}
    first = labelled.groupBy("cluster").agg(F.min("customer_id").alias("first"))
    spare = (labelled.join(F.broadcast(first), "cluster").filter("customer_id != first")
             .orderBy("customer_id").limit(len(empty)).select("customer_id", "cluster").collect())
    for i, row in zip(empty, spare):
        fixed[i] = [math.inf] * len(features)
    return fixed, {row["customer_id"]: i for i, row in zip(empty, spare)}


def converge(points: DataFrame, features: list[str], starts: dict[int, list[list[float]]],
             max_steps: int | None = None) -> tuple[dict[int, list[list[float]]], int, dict[int, dict[int, int]]]:
    """Lloyd to convergence with k non-empty clusters in every group.

    Returns the centres, the number of steps, and per group the customers that leave a shared
    point for an otherwise empty cluster (see :func:`_reseed`).
    """
    state, total, empty = lloyd(points, features, starts, max_steps)
    moved: dict[int, dict[int, int]] = {}
    while broken := {g: e for g, e in empty.items() if e and g not in moved}:
        fixed = {}
        for g, e in broken.items():
            centres, spare = _reseed(points, features, g, state[g], e)
            if spare:
                state[g], moved[g] = centres, spare
            else:
                fixed[g] = centres
        if not fixed:
            break
        again, used, empty = lloyd(points, features, fixed, max_steps)
        state.update(again)
        total += used
    return state, total, moved


def pin_points(points: DataFrame, features: list[str], keep: list[str] | None = None,
               group: Column | None = None) -> DataFrame:
    """Pin the points (with a ``group`` column) in the checkpoint folder, hashed by customer."""
    cols = list(dict.fromkeys(["customer_id", *(keep or KEEP), *features]))
    g = (group if group is not None else F.lit(0)).cast("bigint").alias("group")
    return reliable_checkpoint(points.select(g, *cols).repartition("group", "customer_id")
                               .sortWithinPartitions("group", "customer_id"))


def global_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add the 0-based position of every row in ``order`` (a total order).

    A range-partitioned sort puts consecutive rows in consecutive
    partitions; ``monotonically_increasing_id`` then numbers rows inside each
    partition.  The numbered rows are pinned in the checkpoint folder, the
    row count of every partition (one row per partition) gives its offset,
    and position = offset + local index.  No step puts all rows in one task.
    """
    numbered = reliable_checkpoint(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_mid"), 33)
    counts = numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"),
    )
    local = F.col("_mid") - F.shiftleft(F.col("_part"), 33)
    return (numbered.withColumn("_part", part).join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_off") + local).drop("_mid", "_part", "_off"))


def group_sizes(points: DataFrame) -> dict[int, int]:
    """Points per group (one row per group reaches the driver)."""
    return {r["group"]: r["n"] for r in points.groupBy("group").agg(F.count(F.lit(1)).alias("n")).collect()}


def quantile_starts(points: DataFrame, features: list[str], ks: dict[int, int],
                    band_by: str = "monetary") -> dict[int, list[list[float]]]:
    """Per group, centres of k equal-size bands of its points sorted by ``band_by``, then id.

    The point at 1-based position p of the group's n points is in band
    ``floor(k (p - 1) / n)``.  One sort over (group, ``band_by``, id) serves
    every group; a group's offset is the number of points in earlier groups.
    """
    sizes = group_sizes(points)
    before, offsets = 0, {}
    for g in sorted(sizes):
        offsets[g] = before
        before += sizes[g]
    # One lookup row per fitted group, keyed by the stored group its points
    # come from (the shared copy for a sweep, the group itself otherwise).
    rows = []
    for g, k in ks.items():
        source = g if g in sizes else EVERY_GROUP
        if source in sizes:
            rows.append((source, g, offsets[source], sizes[source], k))
    lookup = points.sparkSession.createDataFrame(
        rows, "group bigint, _fit bigint, _off bigint, _n bigint, _k int")
    ranked = global_positions(points, [F.col("group").asc(), F.col(band_by).asc(), F.col("customer_id").asc()])
    banded = ranked.join(F.broadcast(lookup), "group").withColumn(
        "band", F.floor(F.col("_k") * (F.col("position") - F.col("_off")) / F.col("_n")).cast("int"))
    aggs = [F.count(F.lit(1)).alias("n")] + [F.sum(F.col(f).cast(_EXACT)).alias(f) for f in features]
    means: dict[int, dict[int, list[float]]] = {g: {} for g in ks}
    for row in banded.groupBy("_fit", "band").agg(*aggs).collect():
        means[row["_fit"]][row["band"]] = [float(row[f]) / row["n"] for f in features]
    return {g: [means[g][i] for i in range(ks[g])] for g in ks}


def mllib_start(points: DataFrame, features: list[str], k: int, seed: int, max_iter: int | None = None) -> list[list[float]]:
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    vectors = VectorAssembler(inputCols=features, outputCol="features").transform(
        points.select(*[F.col(f).cast("double").alias(f) for f in features]))
    model = KMeans(k=k, seed=seed, maxIter=max_iter or 300, featuresCol="features").fit(vectors)
    return [[float(x) for x in c] for c in model.clusterCenters()]


def _renumbered(labelled: DataFrame, ks: dict[int, int], by_spend: bool) -> tuple[DataFrame, dict[int, float]]:
    """All groups with final cluster numbers and ``k``, and each group's inertia, from one aggregate.

    ``by_spend`` numbers clusters by ascending mean monetary, frequency and recency.
    """
    stats = labelled.groupBy("group", "cluster").agg(
        *[F.sum(F.col(f).cast(_EXACT)).alias(f) for f in ORDER_FEATURES],
        F.sum(F.col("d2").cast("decimal(38,6)")).alias("d2"),
        F.count(F.lit(1)).alias("n")).collect()
    numbers, inertia = [], dict.fromkeys(ks, 0)
    for row in stats:
        inertia[row["group"]] += row["d2"]
    key = lambda r: (r["group"], *(float(r[f]) / r["n"] for f in ORDER_FEATURES if by_spend), r["cluster"])
    place = dict.fromkeys(ks, 0)
    for row in sorted(stats, key=key):
        group = row["group"]
        numbers.append((group, row["cluster"], place[group] if by_spend else row["cluster"], ks[group]))
        place[group] += 1
    lookup = labelled.sparkSession.createDataFrame(numbers, "group bigint, cluster int, number int, k int")
    out = (labelled.drop("d2").join(F.broadcast(lookup), ["group", "cluster"])
           .drop("cluster").withColumnRenamed("number", "cluster"))
    return out, {group: float(total) for group, total in inertia.items()}


def _starts(pinned: DataFrame, features: list[str], ks: dict[int, int], seed: int, method: str,
            max_iter: int | None) -> dict[int, list[list[float]]]:
    if method == "quantile":
        return quantile_starts(pinned, features, ks)
    if method == "mllib":
        starts = {}
        for g, k in ks.items():
            c = mllib_start(pinned.filter(_of_group(g)), features, k, seed, max_iter)
            starts[g] = c if len(c) == k else quantile_starts(pinned, features, {g: k})[g]
        return starts
    raise ValueError(f"unknown k-means method {method!r}")


def fit_groups(pinned: DataFrame, ks: dict[int, int], features: list[str], seed: int = 123,
               method: str = "quantile", max_iter: int | None = None, steps: int | None = None,
               keep: list[str] | None = None) -> dict[int, Clustering]:
    """Fit one partition per group of pinned points, all groups advancing together.

    ``ks`` maps each group to its cluster count.  ``steps`` set: exactly that
    many Lloyd steps from the start, clusters keep their band numbers and no
    convergence test is made.  Otherwise steps run until stable and clusters
    are renumbered by spend.
    """
    starts = _starts(pinned, features, ks, seed, method, max_iter)
    moved = None
    if steps is not None:
        state, used, _ = lloyd(pinned, features, starts, max_steps=steps, until_stable=False)
    else:
        state, used, moved = converge(pinned, features, starts, max_steps=max_iter)
    labelled = label_points(pinned, features, state, moved=moved)
    shared, inertia = _renumbered(labelled, ks, steps is None)
    kept = list(dict.fromkeys(keep or KEEP))
    return {g: Clustering(shared.filter(F.col("group") == g).select("customer_id", *kept, "cluster"), inertia[g], k, used, shared)
            for g, k in ks.items()}


def fit_many(points: DataFrame, ks: list[int], features: list[str] | None = None, seed: int = 123,
             method: str = "quantile", max_iter: int | None = None, steps: int | None = None,
             keep: list[str] | None = None) -> list[Clustering]:
    """Fit the same points once per k (each k is a group); fails when any k exceeds the points."""
    features = features or RAW_FEATURES
    pinned = pin_points(points, features, keep, group=F.lit(EVERY_GROUP))
    n = group_sizes(pinned).get(EVERY_GROUP, 0)
    too_big = [k for k in ks if k > n]
    if too_big:
        raise ValueError(f"k-means needs at least k={max(too_big)} customers, found {n}")
    fits = fit_groups(pinned, {k: k for k in ks}, features, seed, method, max_iter, steps, keep)
    return [fits[k] for k in ks]


def fit_kmeans(points: DataFrame, k: int, features: list[str] | None = None, seed: int = 123,
               method: str = "quantile", max_iter: int | None = None, steps: int | None = None,
               keep: list[str] | None = None) -> Clustering:
    """Fit k-means with one k; see :func:`fit_groups`."""
    return fit_many(points, [k], features, seed, method, max_iter, steps, keep)[0]
