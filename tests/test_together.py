"""Products counted together in tiles, against counting every pair; all baskets are made up."""

from collections import Counter

import numpy as np
import pytest

from basketry.operators.together import counted_together


@pytest.mark.parametrize("width", [3, 8192])
def test_every_pair_is_counted(spark, width):
    rng = np.random.default_rng(4)
    baskets = [sorted(rng.choice(20, size, replace=False).tolist()) for size in (0, 1, 20, 20, *rng.integers(0, 9, 60))]
    table = spark.createDataFrame([(x,) for x in baskets], "products array<int>").repartition(3)
    wanted = Counter((a, b) for x in baskets for a in x for b in x)
    for both_ways in (False, True):
        found = counted_together(table, 20, np.nonzero, both_ways, width).collect()
        got = {(r.product, r.other): r.baskets for r in found}
        assert len(got) == len(found)
        assert got == {pair: n for pair, n in wanted.items() if both_ways or pair[0] <= pair[1]}


def test_no_products_give_no_pairs(spark):
    assert counted_together(spark.createDataFrame([([],)], "products array<int>"), 0, np.nonzero).isEmpty()
