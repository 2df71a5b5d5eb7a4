"""Histogram and kernel density against NumPy formulas."""

import math

import numpy as np
import pytest

from basketry.operators.distributions import density_curve, histogram


def values(spark, xs):
    return spark.createDataFrame([(float(x),) for x in xs], "v double")


def counts(spark, xs, bins):
    return [r.customer_count for r in histogram(values(spark, xs), "v", bins).collect()]


def test_histogram_last_bin_is_closed(spark):
    assert counts(spark, [0, 1, 2, 3, 4], 2) == [2, 3]


def test_histogram_keeps_empty_bins(spark):
    assert counts(spark, [0, 0, 9], 3) == [2, 0, 1]


def test_histogram_widens_a_constant(spark):
    rows = histogram(values(spark, [3, 3, 3]), "v", 2).collect()
    assert [(r.bin_lo, r.bin_hi, r.customer_count) for r in rows] == [(2.5, 3.0, 0), (3.0, 3.5, 3)]


def test_histogram_no_values_no_rows(spark):
    assert histogram(values(spark, []), "v", 5).count() == 0


def test_histogram_matches_numpy(spark):
    rng = np.random.default_rng(7)
    xs = rng.integers(0, 500, 2000)
    want, _ = np.histogram(xs, bins=30)
    assert counts(spark, xs, 30) == list(want)


def test_density_example(spark):
    rows = density_curve(values(spark, [0, 1, 2, 3, 4]), "v", points=3).collect()
    xs = [0.0, 1.0, 2.0, 3.0, 4.0]
    sd = float(np.std(xs, ddof=1))
    h = sd * 5 ** -0.2
    assert h == pytest.approx(1.145977, abs=1e-6)
    mid = rows[1]
    assert mid.x == 2.0
    assert mid.density == pytest.approx(0.195149, abs=1e-6)
    expect = sum(math.exp(-0.5 * ((2.0 - x) / h) ** 2) for x in xs) / (5 * h * math.sqrt(2 * math.pi))
    assert mid.density == pytest.approx(expect, rel=1e-12)
    assert mid.scaled_count == pytest.approx(mid.density * 5 * 4 / 30, rel=1e-12)


def test_density_zero_variance(spark):
    assert density_curve(values(spark, [3, 3, 3]), "v").count() == 0
