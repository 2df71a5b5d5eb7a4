"""How many baskets hold two products together, for all pairs of products.

The table of pairs is cut into square tiles.  A tile is counted whole by one task, which gets
of each basket only the products on the tile's two sides, so no pair of one basket ever
becomes a row, and what a task holds depends on neither the baskets nor their sizes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most products on one side of a tile, and sides that the products are dealt to at least.
WIDTH, SIDES = 8192, 8
#: Baskets that travel together, pairs that are added up at once, and cells that are looked through at once.
_BASKETS, _PAIRS, _CELLS = 10_000, 1 << 18, 1 << 21


def product_numbers(products: DataFrame) -> DataFrame:
    """The different values of the only column of ``products``, numbered from 0 in their order, as ``product``."""
    name = products.columns[0]
    names = [row[0] for row in products.distinct().orderBy(name).collect()]
    return products.sparkSession.createDataFrame(
        pa.table({name: pa.array(names, pa.string()), "product": pa.array(range(len(names)), pa.int32())}))


def _add_pairs(counts: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Add the pairs of some baskets to ``counts``; each side has baskets, ascending, and their products."""
    ends = np.searchsorted(right[0], np.arange(_BASKETS), "right")
    sizes = np.diff(ends, prepend=0)
    # In the order of the rows of ``counts``, so that neighbouring cells are added to one after the other.
    baskets, products = left[:, np.argsort(left[1], kind="stable")].astype(np.int64)
    n = sizes[baskets]
    before = np.cumsum(n) - n
    cuts = np.unique(np.append(np.searchsorted(before, np.arange(0, n.sum(), _PAIRS)), len(n)))
    for start, end in zip(cuts, cuts[1:]):
        part, total = slice(start, end), n[start:end].sum()
        others = np.arange(total) + np.repeat((ends - sizes)[baskets[part]] - before[part] + before[start], n[part])
        np.add.at(counts.reshape(-1), np.repeat(products[part] * counts.shape[1], n[part]) + right[1][others], np.int32(1))


def counted_together(baskets: DataFrame, n_products: int, chosen: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
                     both_ways: bool = False, width: int = WIDTH) -> DataFrame:
    """Pairs ``product``, ``other`` of products below ``n_products`` and the ``baskets`` that hold both.

    ``baskets`` has one column, arrays of different products.  ``chosen`` gets some products' counts,
    one row each, with all others of one tile, and returns the rows and columns of those to return.
    Every pair comes once, the lower product first, or with ``both_ways`` once from each side.  A
    product with itself counts its baskets.
    """
    width = max(1, min(width, -(-n_products // SIDES)))
    sides = max(1, -(-n_products // width))
    tiles = [(i, j) for i in range(sides) for j in range(i, sides)]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), _BASKETS):
                lists = batch.column(0).slice(at, _BASKETS)
                products = lists.flatten().to_numpy()
                basket = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
                order = np.argsort(products // width, kind="stable")
                held = np.stack([basket[order], products[order] % width]).astype(np.uint16)
                cuts = np.searchsorted(products[order] // width, np.arange(sides + 1))
                parts = [held[:, a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
                found = [(k, parts[i], parts[j]) for k, (i, j) in enumerate(tiles) if parts[i] and parts[j]]
                for k, left, right in found:
                    yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([left]), pa.array([right])], ["tile", "left", "right"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, tile = None, None
        for batch in batches:
            for k, left, right in zip(*batch.columns):
                if counts is None:
                    tile, counts = tiles[k.as_py()], np.zeros((width, width), np.int32)
                _add_pairs(counts, *(np.frombuffer(x.as_buffer(), np.uint16).reshape(2, -1) for x in (left, right)))
        if counts is None:
            return
        i, j = tile
        step = max(1, _CELLS // width)
        for table, first, second in [(counts, i, j), (counts.T, j, i)][:2 if both_ways and i != j else 1]:
            for at in range(0, width, step):
                part = np.ascontiguousarray(table[at:at + step])
                rows, columns = chosen(part)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows + (first * width + at), pa.int32()), pa.array(columns + second * width, pa.int32()),
                     pa.array(part[rows, columns], pa.int64())], ["product", "other", "baskets"])

    found = (baskets.mapInArrow(deal, "tile int, left binary, right binary").repartitionById(len(tiles), F.col("tile"))
             .mapInArrow(count, "product int, other int, baskets long").where("baskets > 0"))
    return found if both_ways else found.where("product <= other")
