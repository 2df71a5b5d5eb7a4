"""Equal-width histograms and Gaussian kernel density curves as tables.

Both are computed from per-value counts, so the work is one grouped pass
over the values plus a fixed number of output points; no value is collected.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def histogram(values: DataFrame, col: str, bins: int = 30) -> DataFrame:
    """``bins`` equal-width bins between the smallest and largest value.

    Edge i is ``lo + i x (hi - lo) / bins`` (the last edge is ``hi``); bin b
    holds ``edge_b <= v < edge_b+1`` and the last bin also holds ``hi``.  A
    constant column widens to ``lo - 0.5 .. hi + 0.5``.  Empty bins are kept;
    there are no rows when there are no values.
    """
    v = F.col(col).cast("double")
    stats = values.select(F.struct(F.min(v).alias("lo"), F.max(v).alias("hi"))).scalar()
    present = values.select(v.alias("v")).filter(F.col("v").isNotNull())
    # The bounds enter once, as columns; later steps refer to them by name so
    # the per-row expression stays small.
    staged = present.select(
        "v", F.when(stats.getField("lo") == stats.getField("hi"), stats.getField("lo") - 0.5)
        .otherwise(stats.getField("lo")).alias("lo"),
        F.when(stats.getField("lo") == stats.getField("hi"), stats.getField("hi") + 0.5)
        .otherwise(stats.getField("hi")).alias("hi"),
    ).withColumn("width", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))

    def edge(i):
        return F.when(i >= bins, F.col("hi")).otherwise(F.col("lo") + i.cast("double") * F.col("width"))

    guess = staged.withColumn("b0", F.least(F.greatest(
        F.floor((F.col("v") - F.col("lo")) / F.col("width")).cast("int"), F.lit(0)), F.lit(bins - 1)))
    # Correct the floating-point guess by one bin against the exact edges.
    b0 = F.col("b0")
    down = guess.withColumn("b1", F.when((b0 > 0) & (F.col("v") < edge(b0)), b0 - 1).otherwise(b0))
    b1 = F.col("b1")
    up = down.withColumn("bin", F.when((b1 < bins - 1) & (F.col("v") >= edge(b1 + 1)), b1 + 1).otherwise(b1))
    counts = up.groupBy("bin").agg(F.count(F.lit(1)).alias("customer_count"))
    grid = values.sparkSession.range(bins).select(
        F.col("id").cast("int").alias("bin"),
        stats.alias("s"),
    ).filter(F.col("s.lo").isNotNull()).select(
        "bin",
        F.when(F.col("s.lo") == F.col("s.hi"), F.col("s.lo") - 0.5).otherwise(F.col("s.lo")).alias("lo"),
        F.when(F.col("s.lo") == F.col("s.hi"), F.col("s.hi") + 0.5).otherwise(F.col("s.hi")).alias("hi"),
    ).withColumn("width", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    b = F.col("bin")
    return (grid.join(counts, "bin", "left")
            .select(b, edge(b).alias("bin_lo"), edge(b + 1).alias("bin_hi"),
                    F.coalesce(F.col("customer_count"), F.lit(0)).cast("bigint").alias("customer_count"))
            .orderBy("bin"))


def density_curve(values: DataFrame, col: str, points: int = 200, bins: int = 30) -> DataFrame:
    """Gaussian kernel density at ``points`` evenly spaced points from lo to hi.

    Bandwidth by Scott's rule, ``h = s x n^(-1/5)`` with the sample standard
    deviation ``s``.  ``scaled_count = density x n x (hi - lo) / bins`` puts
    the curve on the histogram's count axis.  No rows when ``s`` is 0 or
    undefined.  Each distinct value contributes to every grid point through
    a fixed-length array, summed per grid point after a map-side partial
    aggregate: the work is linear in the number of distinct values.
    """
    v = F.col(col).cast("double")
    present = values.filter(v.isNotNull())
    stats = present.select(F.struct(
        F.count(F.lit(1)).alias("n"), F.stddev_samp(v).alias("sd"),
        F.min(v).alias("lo"), F.max(v).alias("hi"))).scalar()
    n, sd = stats.getField("n").cast("double"), stats.getField("sd")
    lo, hi = stats.getField("lo"), stats.getField("hi")
    per_value = present.groupBy(v.alias("x_i")).agg(F.count(F.lit(1)).alias("w"))
    staged = per_value.select(
        "x_i", "w", lo.alias("lo"),
        ((hi - lo) / F.lit(float(points - 1))).alias("step"),
        (sd * F.pow(n, F.lit(-0.2))).alias("h"),
    ).filter(F.col("h") > 0)
    contrib = staged.select(
        F.posexplode(F.transform(
            F.sequence(F.lit(0), F.lit(points - 1)),
            lambda j: F.col("w") * F.exp(
                -0.5 * F.pow((F.col("lo") + j.cast("double") * F.col("step") - F.col("x_i")) / F.col("h"), 2)),
        )).alias("point", "part"))
    sums = contrib.groupBy("point").agg(F.sum("part").alias("kernel_sum"))
    h = sd * F.pow(n, F.lit(-0.2))
    step = (hi - lo) / F.lit(float(points - 1))
    inv_sqrt_2pi = 1.0 / math.sqrt(2.0 * math.pi)
    density = F.col("kernel_sum") * F.lit(inv_sqrt_2pi) / (n * h)
    return (sums.filter(sd.isNotNull() & (sd > 0))
            .select(F.col("point").cast("int").alias("point"),
                    (lo + F.col("point").cast("double") * step).alias("x"),
                    density.alias("density"),
                    (density * n * (hi - lo) / F.lit(float(bins))).alias("scaled_count"))
            .orderBy("point"))
