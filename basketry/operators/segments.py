"""Customer segmentation on RFM and the tables drawn from it.

``segment_customers`` clusters raw recency, frequency and monetary (which in
practice bands customers by spend); ``segment_customers_scaled`` is a second,
independent clustering of the min-max scaled features.  Cluster numbers run
from 0 by ascending mean monetary, so number c is also the spend rank used to
attach personas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.columns import round_half_even
from basketry.operators import kmeans as K
from basketry.operators.rfm import min_max_scale
from basketry.operators.silhouette import estimated_silhouette, estimated_silhouettes, exact_silhouettes

SEGMENT_COLUMNS = ["customer_id", "recency", "frequency", "monetary", "cluster"]
DEFAULT_KS = range(2, 11)
#: Cells per cluster against which the choose-k table scores customers.
SWEEP_CELLS = 400


def segment_customers(rfm_rows: DataFrame, k: int = 5, seed: int = 123, method: str = "quantile") -> DataFrame:
    """Every customer with its cluster (0..k-1) from k-means on raw R, F, M."""
    fit = K.fit_kmeans(rfm_rows, k, K.RAW_FEATURES, seed=seed, method=method)
    return fit.labelled.select(*SEGMENT_COLUMNS)


def segment_customers_scaled(rfm_rows: DataFrame, k: int = 5, seed: int = 42, method: str = "quantile") -> DataFrame:
    """A second k-means on min-max scaled R, F, M; clusters numbered by raw means."""
    scaled = min_max_scale(rfm_rows)
    fit = K.fit_kmeans(scaled, k, K.SCALED_FEATURES, seed=seed, method=method)
    return fit.labelled.select(*SEGMENT_COLUMNS)


def _exact_mean(c: str):
    return (F.sum(F.col(c).cast("decimal(38,10)")).cast("double") / F.count(F.lit(1)))


def segment_summary(segments: DataFrame) -> DataFrame:
    """Mean recency, frequency and monetary per cluster, rounded to one place half to even."""
    return segments.groupBy("cluster").agg(
        *[round_half_even(_exact_mean(c), 1).alias(c) for c in ("recency", "frequency", "monetary")]
    ).orderBy("cluster")


def segment_sizes(segments: DataFrame) -> DataFrame:
    """Customers per cluster and their percentage (two places, half to even)."""
    sizes = segments.groupBy("cluster").agg(F.count(F.lit(1)).alias("customer_count"))
    # The unpartitioned window runs over the k cluster rows only, never over customers.
    total = F.sum("customer_count").over(Window.partitionBy())
    return sizes.select(
        "cluster", "customer_count",
        round_half_even(F.col("customer_count") * 100.0 / total, 2).alias("pct"),
    ).orderBy("cluster")


def scaled_segment_profile(segments_scaled: DataFrame) -> DataFrame:
    """Raw, unrounded mean R, F, M per cluster of the scaled clustering (radar data)."""
    return segments_scaled.groupBy("cluster").agg(
        *[_exact_mean(c).alias(c) for c in ("recency", "frequency", "monetary")]
    ).orderBy("cluster")


def _personas_for(personas: DataFrame, k: int) -> DataFrame:
    chosen = personas.select(F.col("cluster_rank").alias("cluster"), "persona", "action")
    if k != 5:
        chosen = chosen.filter(F.lit(False))
    return chosen


def label_segments(segments: DataFrame, personas: DataFrame, k: int = 5) -> DataFrame:
    """Persona and action per customer by the spend rank of its cluster (k = 5 only)."""
    return segments.join(_personas_for(personas, k), "cluster", "left").select(
        "customer_id", "cluster", "persona", "action")


def segment_metrics_long(summary: DataFrame) -> DataFrame:
    """One row per cluster and metric (Recency, Frequency, Monetary) of the rounded summary."""
    renamed = summary.select("cluster", F.col("recency").alias("Recency"),
                             F.col("frequency").alias("Frequency"), F.col("monetary").alias("Monetary"))
    return renamed.unpivot("cluster", ["Recency", "Frequency", "Monetary"], "metric", "value")


def segment_persona_report(segments: DataFrame, personas: DataFrame, k: int = 5) -> DataFrame:
    """Size, share, rounded means, persona and action per cluster."""
    report = segment_sizes(segments).join(segment_summary(segments), "cluster")
    return report.join(_personas_for(personas, k), "cluster", "left").select(
        "cluster", "customer_count", "pct", "recency", "frequency", "monetary", "persona", "action"
    ).orderBy("cluster")


# --- choosing k ----------------------------------------------------------------

def _sweep_fits(rfm_rows: DataFrame, ks, seed: int, method: str,
                features: list[str] | None = None) -> tuple[list[K.Clustering], int]:
    n = rfm_rows.count()
    usable = [k for k in ks if k < n]
    feats = features or K.RAW_FEATURES
    keep = list(dict.fromkeys([*K.KEEP, *feats]))
    fits = K.fit_many(rfm_rows, usable, feats, seed=seed, method=method, keep=keep) if usable else []
    return fits, n


def _combined_labels(fits: list[K.Clustering], features: list[str]) -> DataFrame:
    """One row per customer with one label column per fit (fits of one sweep share their points)."""
    shared = fits[0].shared
    pivot = [F.max(F.when(F.col("group") == f.k, F.col("cluster"))).alias(f"label_{i}")
             for i, f in enumerate(fits)]
    return shared.groupBy("customer_id", *features).agg(*pivot)


def elbow_curve(rfm_rows: DataFrame, ks=DEFAULT_KS, seed: int = 123, method: str = "quantile",
                features: list[str] | None = None) -> DataFrame:
    """Inertia of a converged k-means partition for every k below the customer count.

    ``features`` defaults to recency, frequency and monetary; any numeric
    columns of ``rfm_rows`` may be given instead.
    """
    fits, _ = _sweep_fits(rfm_rows, ks, seed, method, features)
    spark = rfm_rows.sparkSession
    return spark.createDataFrame([(f.k, f.inertia) for f in fits], "k int, inertia double")


def _silhouette_rows(fits: list[K.Clustering], exact: bool,
                     features: list[str] | None = None) -> list[tuple[int, float, bool]]:
    if not fits:
        return []
    features = features or K.RAW_FEATURES
    combined = _combined_labels(fits, features)
    labels = [f"label_{i}" for i in range(len(fits))]
    found = (exact_silhouettes(combined, features, labels) if exact
             else estimated_silhouettes(combined, features, labels, SWEEP_CELLS)).collect()
    by_part = {r["part"]: r["silhouette"] for r in found}
    return [(f.k, float(by_part[i]), not exact) for i, f in enumerate(fits)]


def silhouette_curve(rfm_rows: DataFrame, ks=DEFAULT_KS, seed: int = 123, method: str = "quantile",
                     features: list[str] | None = None) -> DataFrame:
    """Exact mean Euclidean silhouette of each sweep partition (every pair counted)."""
    fits, _ = _sweep_fits(rfm_rows, ks, seed, method, features)
    rows = _silhouette_rows(fits, exact=True, features=features)
    return rfm_rows.sparkSession.createDataFrame(rows, "k int, silhouette double, is_estimate boolean")


def k_selection_sweep(rfm_rows: DataFrame, ks=DEFAULT_KS, seed: int = 123, method: str = "quantile",
                      features: list[str] | None = None) -> DataFrame:
    """Inertia and silhouette from the same fit per k.

    One pass estimates all silhouettes, to within 0.02, in time linear in the customers;
    :func:`silhouette_curve` has exact ones.
    """
    fits, _ = _sweep_fits(rfm_rows, ks, seed, method, features)
    sil = {k: (s, e) for k, s, e in _silhouette_rows(fits, exact=False, features=features)}
    rows = [(f.k, f.inertia, sil[f.k][0], sil[f.k][1]) for f in fits]
    return rfm_rows.sparkSession.createDataFrame(
        rows, "k int, inertia double, silhouette double, is_estimate boolean")


def sweep_and_segments(rfm_rows: DataFrame, k: int = 5, ks=DEFAULT_KS, seed: int = 123,
                       method: str = "quantile") -> tuple[DataFrame, DataFrame]:
    """The choose-k table and the k-cluster segments from one grouped fit.

    Fits are deterministic, so the sweep's partition for ``k`` is exactly
    what :func:`segment_customers` returns; it is reused instead of fitted
    again.  ``k`` outside the sweep is fitted on its own.
    """
    fits, _ = _sweep_fits(rfm_rows, ks, seed, method)
    sil = {kk: (v, e) for kk, v, e in _silhouette_rows(fits, exact=False)}
    rows = [(f.k, f.inertia, sil[f.k][0], sil[f.k][1]) for f in fits]
    sweep = rfm_rows.sparkSession.createDataFrame(
        rows, "k int, inertia double, silhouette double, is_estimate boolean")
    chosen = next((f for f in fits if f.k == k), None)
    segments = (chosen.labelled.select(*SEGMENT_COLUMNS) if chosen is not None
                else segment_customers(rfm_rows, k, seed=seed, method=method))
    return sweep, segments


def kmeans_quantile_seeded(rfm_rows: DataFrame, k: int = 5, steps: int = 10) -> DataFrame:
    """Fully determined k-means: monetary-band start and exactly ``steps`` Lloyd steps."""
    fit = K.fit_kmeans(rfm_rows, k, K.RAW_FEATURES, method="quantile", steps=steps)
    return fit.labelled.select(*SEGMENT_COLUMNS, F.lit(fit.inertia).alias("inertia"))


def silhouette_estimate(rfm_rows: DataFrame, k: int = 5, steps: int = 10, cells: int = 2000) -> DataFrame:
    """Estimated mean silhouette of the reproducible k-cluster partition."""
    fit = K.fit_kmeans(rfm_rows, k, K.RAW_FEATURES, method="quantile", steps=steps)
    est = estimated_silhouette(fit.labelled, K.RAW_FEATURES, "cluster", cells)
    return est.select(F.lit(k).alias("k"),
                      F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("silhouette"))).alias("silhouette"),
                      F.lit(True).alias("is_estimate"))


def segments_by_window(rfm_windows: DataFrame, windows: DataFrame, default_k: int = 5,
                       seed: int = 123, method: str = "quantile") -> DataFrame:
    """K-means per saved request with the cluster count it asks for (default 5).

    Every window is a group of one fit: each Lloyd step is a single job over
    the points of all windows.  Windows with fewer customers than k give no
    rows.  Only the request list and per-window counts reach the driver.
    """
    spark = rfm_windows.sparkSession
    empty = spark.createDataFrame([], "window_id bigint, customer_id bigint, k int, cluster int")
    wanted = {r["window_id"]: int(r["n_clusters"] or default_k)
              for r in windows.select("window_id", "n_clusters").collect()}
    pinned = K.pin_points(rfm_windows, K.RAW_FEATURES, group=F.col("window_id"))
    sizes = K.group_sizes(pinned)
    ks = {g: wanted.get(g, default_k) for g, n in sizes.items() if n >= wanted.get(g, default_k)}
    if not ks:
        return empty
    fits = K.fit_groups(pinned, ks, K.RAW_FEATURES, seed=seed, method=method)
    return next(iter(fits.values())).shared.select(F.col("group").alias("window_id"), "customer_id", "k", "cluster")


def segment_migration(rfm_windows: DataFrame, windows: DataFrame, k: int = 5, steps: int = 10) -> DataFrame:
    """Customers moving between spend clusters from one saved window to the next.

    Every window with at least ``k`` customers gets the reproducible k-cluster partition, all of
    them in one grouped fit.  Windows follow each other by start date, end date and id.  A null
    ``from_cluster`` marks newcomers, a null ``to_cluster`` customers who are gone.
    """
    pinned = K.pin_points(rfm_windows, K.RAW_FEATURES, group=F.col("window_id"))
    ks = {group: k for group, n in K.group_sizes(pinned).items() if n >= k}
    if not ks:
        return rfm_windows.sparkSession.createDataFrame(
            [], "from_window_id bigint, to_window_id bigint, from_cluster int, to_cluster int, "
                "customer_count bigint, from_share double")
    fits = K.fit_groups(pinned, ks, K.RAW_FEATURES, steps=steps)
    labels = next(iter(fits.values())).shared.select(F.col("group").alias("window_id"), "customer_id", "cluster")
    # The saved requests are few; their order needs no distributed sort.
    in_order = Window.partitionBy(F.lit(0)).orderBy("start_date", "end_date", "window_id")
    pairs = (windows.filter(F.col("window_id").isin(list(ks)))
             .select(F.col("window_id").alias("from_window_id"),
                     F.lead("window_id").over(in_order).alias("to_window_id"))
             .filter("to_window_id is not null"))
    keys = ["from_window_id", "to_window_id", "customer_id"]
    first = pairs.join(labels, F.col("from_window_id") == F.col("window_id")).select(
        *keys, F.col("cluster").alias("from_cluster"))
    second = pairs.join(labels, F.col("to_window_id") == F.col("window_id")).select(
        *keys, F.col("cluster").alias("to_cluster"))
    moves = (first.join(second, keys, "full").groupBy("from_window_id", "to_window_id", "from_cluster", "to_cluster")
             .agg(F.count(F.lit(1)).alias("customer_count")))
    leaving = Window.partitionBy("from_window_id", "to_window_id", "from_cluster")
    return moves.withColumn("from_share", F.when(
        F.col("from_cluster").isNotNull(), F.col("customer_count") / F.sum("customer_count").over(leaving)))
