"""Embedding near-duplicates by iterative quantisation and multi-index hash tables.

Iterative quantisation turns centred vectors so that the signs of their coordinates
are balanced bits that keep angles.  Each hash table files every vector under some of
its bits; near vectors agree on all of them in at least one table.  What meets in a
bucket is then compared by its original vectors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.bk_tree import smallest_reachable
from basketry.llm.components import connected_components
from basketry.llm.storage import stored

#: Vectors on which the rotations are learned.
FIT_ROWS = 10_000
#: Vectors that a bucket holds on average, and that one side of a comparison holds on average at most.
BUCKET_ROWS, TILE_ROWS = 4000, 2000
#: Share of pairs exactly at the threshold that the tables must find on the sample.
RECALL = 0.98
#: Tables at most; where they do not reach the recall, keys get shorter until they do.
MOST_TABLES = 256


def learn_rotation(vectors: np.ndarray, bits: int, seed: int, steps: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Mean and projection whose signs are the codes: principal axes, turned to fit their own signs."""
    mean = vectors.mean(0)
    axes = np.linalg.eigh((vectors - mean).T @ (vectors - mean))[1][:, ::-1][:, :bits]
    turned = np.linalg.qr(np.random.default_rng(seed).normal(size=(axes.shape[1], axes.shape[1])))[0]
    flat = (vectors - mean) @ axes
    for _ in range(steps):
        left, _, right = np.linalg.svd(np.where(flat @ turned >= 0, 1.0, -1.0).T @ flat)
        turned = (left @ right).T
    return mean, axes @ turned


def neighbours_at(sample: np.ndarray, cosine: float, seed: int = 0) -> np.ndarray:
    """For each unit vector one neighbour at exactly ``cosine`` in a random direction, and one towards another vector."""
    random = np.random.default_rng(seed)
    away = np.stack([random.normal(size=sample.shape), np.roll(sample, 1, 0) + 1e-6 * random.normal(size=sample.shape)])
    away -= (away * sample).sum(2, keepdims=True) * sample
    away /= np.maximum(np.linalg.norm(away, axis=2, keepdims=True), 1e-300)
    return cosine * sample + math.sqrt(1 - cosine ** 2) * away


@dataclass
class HashTables:
    """Rotations, and the bits (rotation, first, end) by which each table files a vector."""

    rotations: list[tuple[np.ndarray, np.ndarray]]
    tables: list[tuple[int, int, int]]

    @classmethod
    def fit(cls, sample: np.ndarray, n_vectors: int, threshold: float) -> HashTables:
        """Longer keys for more vectors, and tables until ``RECALL`` of the sample meets neighbours at the threshold.

        Centring widens the angles of vectors that share a direction, so the recall is
        measured on the codes, once for each kind of neighbour.
        """
        dimensions = sample.shape[1]
        longest = min(dimensions, 24, max(1, round(math.log2(max(2, n_vectors / BUCKET_ROWS)))))
        neighbours = neighbours_at(sample, threshold)
        rotations, agree = [], []
        for key in range(longest, 0, -1):
            each = dimensions // key
            missed, tables = np.ones((len(neighbours), len(sample)), bool), []
            while missed.mean(1).max() > 1 - RECALL and len(tables) < MOST_TABLES:
                turn, first = len(tables) // each, len(tables) % each * key
                if turn == len(rotations):
                    mean, axes = learn_rotation(sample, dimensions, turn)
                    rotations.append((mean, axes))
                    agree.append(((neighbours - mean) @ axes >= 0) == ((sample - mean) @ axes >= 0))
                missed &= ~agree[turn][:, :, first:first + key].all(2)
                tables.append((turn, first, first + key))
            if missed.mean(1).max() <= 1 - RECALL:
                break
        return cls(rotations[:tables[-1][0] + 1], tables)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Each vector's bucket number in each table."""
        signs = [(vectors - mean) @ turn >= 0 for mean, turn in self.rotations]
        return np.stack([signs[r][:, a:b] @ (1 << np.arange(b - a)) for r, a, b in self.tables], axis=1).astype(np.int64)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of equal length as unit vectors in double precision."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    found = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)
    found = found / np.abs(found).max(1, keepdims=True)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def embedding_groups(vectors: DataFrame, threshold: float = 0.9, id_column: str = "vec_id",
                     vector_column: str = "embedding") -> DataFrame:
    """Link rows whose vectors have a cosine of at least ``threshold``.

    Returns for every row its id, ``n_links``, the other rows linked to it directly, and
    ``component_id``, the smallest id that links lead to, its own included.  All links found
    are exact; the tables are an index that may miss a few near the threshold.  Vectors that are null, empty,
    zero, or hold null or non-finite numbers link with nothing, and neither do those whose
    length differs from the most common one.  Equal vectors are compared as one and counted
    in full.  Repeated ids keep their rows.  An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    sound = F.expr("""vector is not null and exists(vector, x -> x != 0) and
        forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))""")
    sizes = rows.where(sound).groupBy(F.size("vector")).count().collect()
    length = max(sizes, key=lambda row: (row[1], row[0]))[0] if sizes else 0
    usable = F.coalesce(sound, F.lit(False)) & (F.size("vector") == length)
    classes = stored(rows.where(usable).groupBy("vector").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n"))
                     .withColumn("class", F.monotonically_increasing_id()), "vectors")
    count = classes.count()
    sample = classes.orderBy(F.xxhash64("vector"), "class").select("vector").limit(FIT_ROWS).toArrow()
    if count:
        found = _near_pairs(classes, HashTables.fit(_matrix(sample["vector"]), count, threshold), threshold)
    else:
        found = spark.createDataFrame([], "class long, links long, lowest long")
    found = stored(found, "links")
    labels = connected_components(found.where("class != lowest").select("class", "lowest"))
    linked = (classes.join(found.groupBy("class").agg(F.sum("links").alias("links")), "class", "left")
              .join(labels.withColumnRenamed("node", "class"), "class", "left")
              .withColumn("component", F.coalesce("component", "class")))
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = linked.join(smallest, "component").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), "component_id")
    return (rows.where(usable).join(named, "vector").select("id", "n_links", "component_id")
            .unionAll(rows.where(~usable).select("id", F.lit(0).cast("long"), "id"))
            .withColumnRenamed("id", id_column))


def _near_pairs(classes: DataFrame, index: HashTables, threshold: float) -> DataFrame:
    """Per bucket and class: the rows linked to it there first, and the lowest class that those links reach.

    A bucket's members are dealt into tiles, and each pair of tiles is one group, so a
    bucket that holds much of the table is compared by many tasks.
    """
    tables = classes.sparkSession.sparkContext.broadcast(index)

    def file(batches):
        for batch in batches:
            keys = tables.value.buckets(_matrix(batch.column(1)))
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * keys.shape[1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.reshape(-1)))],
                ["class", "vector", "n", "buckets"])

    kind = classes.schema["vector"].dataType.simpleString()
    filed = classes.select("class", "vector", "n").mapInArrow(file, f"class long, vector {kind}, n long, buckets array<long>")
    keyed = filed.select("class", "n", "vector", "buckets", F.posexplode("buckets").alias("table", "bucket"))
    tiles = (stored(keyed.groupBy("table", "bucket").agg(F.count(F.lit(1)).alias("size")), "bucket-sizes")
             .withColumn("tiles", F.ceil(F.col("size") / TILE_ROWS)).where("size > 1").drop("size"))
    dealt = (keyed.join(tiles, ["table", "bucket"]).withColumn("tile", F.pmod(F.xxhash64("class"), "tiles"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
             .withColumns({"a": F.least("tile", "other"), "b": F.greatest("tile", "other")}))

    def compare(group: pa.Table) -> pa.Table:
        table, low, high = (group[name][0].as_py() for name in ("table", "a", "b"))
        group = group.sort_by("class")
        unit, tile = _matrix(group["vector"]), group["tile"].to_numpy()
        buckets = np.stack(group["buckets"].to_numpy())[:, :table]
        weight, number = group["n"].to_numpy(), group["class"].to_numpy()
        links, pairs = np.zeros(len(unit), np.int64), []
        right = np.flatnonzero(tile == high)
        left = np.flatnonzero(tile == low)
        for at in range(0, len(left), 512):
            rows = left[at:at + 512]
            x, y = np.nonzero(unit[rows] @ unit[right].T >= threshold)
            x, y = rows[x], right[y]
            new = (x < y if low == high else x != y)
            x, y = x[new], y[new]
            first = ~(buckets[x] == buckets[y]).any(1)
            x, y = x[first], y[first]
            np.add.at(links, x, weight[y])
            np.add.at(links, y, weight[x])
            pairs.append((x, y))
        lowest = smallest_reachable(len(unit), pairs)
        held = np.flatnonzero(links)
        return pa.table({"class": number[held], "links": links[held], "lowest": number[lowest[held]]})

    return dealt.select("class", "n", "vector", "buckets", "tile", "table", "bucket", "a", "b").groupBy(
        "table", "bucket", "a", "b").applyInArrow(compare, "class long, links long, lowest long")


def embedding_report(vectors: DataFrame) -> DataFrame:
    """Links at a cosine of 0.9 or more, and the one vector of each group that is kept."""
    return embedding_groups(vectors).withColumn("kept", F.col("vec_id") == F.col("component_id"))
