"""Products that customers have not bought yet and that buyers of the same things bought.

Every product points to those that its buyers bought most often besides.  A customer's
products vote for what they point to; where that leaves a draw, popular products win.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.together import counted_together, product_numbers
from basketry.session import reliable_checkpoint

#: Products that each product points to.
NEIGHBOURS = 100
#: Products whose common buyers are counted at once, on each side.
BLOCK = 8192
#: Weight of plain popularity, small enough to break draws only.
POPULARITY = 1e-3


def _nearest(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The products that most buyers of each row's product bought, those with lower numbers first; it is one of them itself."""
    n = min(NEIGHBOURS + 1, counts.shape[1])
    order = np.arange(counts.shape[1]) - counts.astype(np.int64) * counts.shape[1]
    return np.repeat(np.arange(len(counts)), n), np.argpartition(order, n - 1, axis=1)[:, :n].ravel()


def recommended_products(purchases: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` best products for each customer of ``purchases`` (``customer_id``, ``description``).

    Returns ``customer_id``, ``rank`` from 1, ``description`` and ``score``.  Null customers and
    products are left out.  A customer gets fewer products only where fewer are left to buy.
    What the driver and the tasks hold of all data are the products and ``NEIGHBOURS`` others
    for each, which grows with the range on offer, not with the sales.
    """
    purchases = purchases.where("customer_id is not null and description is not null")
    schema = "customer_id long, rank int, product int, score double"
    numbered = product_numbers(purchases.select("description"))
    n_products = numbered.count()
    if not n_products:
        return purchases.sparkSession.createDataFrame([], "customer_id long, rank int, description string, score double")
    baskets = reliable_checkpoint(purchases.join(F.broadcast(numbered), "description").groupBy("customer_id")
                                  .agg(F.sort_array(F.collect_set("product")).alias("products")))
    buyers = np.zeros(n_products)
    for row in baskets.select(F.explode("products").alias("product")).groupBy("product").count().collect():
        buyers[row["product"]] = row["count"]

    # Of the buyers of a product, the share who also bought the other.
    together = counted_together(baskets.select("products"), n_products, _nearest, both_ways=True, width=BLOCK)
    best = Window.partitionBy("product").orderBy(F.desc("baskets"), "other")
    pairs = (together.where("product != other").withColumn("place", F.row_number().over(best))
             .where(F.col("place") <= NEIGHBOURS).toPandas())
    to = np.zeros((n_products, NEIGHBOURS), np.int32)
    share = np.zeros((n_products, NEIGHBOURS))
    at = pairs["product"].to_numpy(), pairs["place"].to_numpy() - 1
    to[at], share[at] = pairs["other"], pairs["baskets"] / buyers[pairs["product"]]
    popular = POPULARITY * buyers / buyers.max()

    by_popularity = np.argsort(-popular, kind="stable").astype(np.int32)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        votes, seen = np.zeros(n_products), np.zeros(n_products, bool)
        for batch in batches:
            customers, ranks, products, scores = [], [], [], []
            for customer, held in zip(batch.column(0).to_pylist(), batch.column(1)):
                held = held.values.to_numpy()
                near = to[held].ravel()
                np.add.at(votes, near, share[held].ravel())
                near = np.sort(near)
                near = near[np.diff(near, prepend=-1) > 0]
                # Without votes, only the most popular products can be among the best.
                seen[near] = seen[held] = True
                popular_ones = by_popularity[:len(near) + len(held) + n]
                rest = popular_ones[~seen[popular_ones]][:n]
                seen[held] = False
                left = np.concatenate([near[seen[near]], rest])
                score = popular[left] + votes[left] / len(held)
                votes[near], seen[near] = 0, False
                if len(left) > n:
                    good = score >= np.partition(score, len(left) - n)[len(left) - n]
                    left, score = left[good], score[good]
                # Products are numbered by name, so equal scores go by name.
                best = np.lexsort((left, -score))[:n]
                customers += [customer] * len(best)
                ranks += range(1, len(best) + 1)
                products += left[best].tolist()
                scores += score[best].tolist()
            yield pa.RecordBatch.from_arrays([pa.array(customers, pa.int64()), pa.array(ranks, pa.int32()), pa.array(products, pa.int32()),
                                              pa.array(scores, pa.float64())], ["customer_id", "rank", "product", "score"])

    found = baskets.select("customer_id", "products").mapInArrow(choose, schema)
    return found.join(F.broadcast(numbered), "product").select("customer_id", "rank", "description", "score")
