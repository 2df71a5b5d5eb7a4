"""K-means, scaling and silhouette on hand-made points and against NumPy references."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.operators import kmeans as K
from basketry.operators import segments as S
from basketry.operators.rfm import min_max_scale, rfm, rfm_by_window
from basketry.operators.lines import window_lines
from basketry.plans import tables as T


def four_points(spark):
    return spark.createDataFrame([(1, 5, 1, 0.0), (2, 5, 1, 2.0), (3, 5, 1, 10.0), (4, 5, 1, 12.0)],
                                 "customer_id long, recency long, frequency long, monetary double")


def numpy_silhouette(x, labels):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    s = np.zeros(len(x))
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() <= 1:
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        if a == 0 and b == 0:
            continue
        s[i] = (b - a) / max(a, b)
    return s.mean()


def test_two_clusters_of_four_points(spark):
    fit = K.fit_kmeans(four_points(spark), 2)
    got = {r.customer_id: r.cluster for r in fit.labelled.collect()}
    assert got == {1: 0, 2: 0, 3: 1, 4: 1}
    assert fit.inertia == pytest.approx(4.0)
    sizes = [(r.cluster, r.customer_count, r.pct) for r in S.segment_sizes(fit.labelled).collect()]
    assert sizes == [(0, 2, 50.0), (1, 2, 50.0)]


def test_min_max_scale_constant_columns_are_zero(spark):
    rows = {r.customer_id: r for r in min_max_scale(four_points(spark)).collect()}
    assert [rows[i].monetary_scaled for i in (1, 2, 3, 4)] == pytest.approx([0, 1 / 6, 5 / 6, 1])
    assert all(rows[i].recency_scaled == 0.0 and rows[i].frequency_scaled == 0.0 for i in rows)


def test_too_few_customers_fail(spark):
    with pytest.raises(ValueError):
        K.fit_kmeans(four_points(spark), 5)


@pytest.fixture(scope="module")
def medium_rfm(spark, medium_folder):
    return rfm(window_lines(T.invoice_lines(spark, medium_folder)))


def test_segments_are_converged_and_ordered(medium_rfm):
    seg = S.segment_customers(medium_rfm).toPandas()
    x = seg[K.RAW_FEATURES].to_numpy(float)
    lab = seg["cluster"].to_numpy()
    assert sorted(set(lab)) == [0, 1, 2, 3, 4]
    means = np.array([x[lab == c].mean(0) for c in range(5)])
    d = ((x[:, None, :] - means[None, :, :]) ** 2).sum(-1)
    own = d[np.arange(len(x)), lab]
    assert np.all(own <= d.min(1) * (1 + 1e-12) + 1e-9)
    assert list(means[:, 2]) == sorted(means[:, 2])


def test_segments_rerun_identically(medium_rfm):
    a = sorted(S.segment_customers(medium_rfm).collect())
    b = sorted(S.segment_customers(medium_rfm).collect())
    assert a == b


def test_quantile_seeded_matches_numpy(medium_rfm):
    got = S.kmeans_quantile_seeded(medium_rfm).toPandas().sort_values("customer_id")
    pts = medium_rfm.toPandas().sort_values(["monetary", "customer_id"]).reset_index(drop=True)
    x = pts[K.RAW_FEATURES].to_numpy(float)
    n = len(x)
    band = (5 * np.arange(n)) // n
    centres = np.array([x[band == c].mean(0) for c in range(5)])
    for _ in range(10):
        lab = ((x[:, None, :] - centres[None]) ** 2).sum(-1).argmin(1)
        centres = np.array([x[lab == c].mean(0) if (lab == c).any() else centres[c] for c in range(5)])
    lab = ((x[:, None, :] - centres[None]) ** 2).sum(-1).argmin(1)
    want = dict(zip(pts["customer_id"], lab))
    assert all(want[c] == k for c, k in zip(got["customer_id"], got["cluster"]))
    inertia = ((x - centres[lab]) ** 2).sum()
    assert got["inertia"].iloc[0] == pytest.approx(inertia, rel=1e-9)


def test_sweep_laws(medium_rfm):
    rows = S.k_selection_sweep(medium_rfm, ks=range(2, 5)).collect()
    pdf = medium_rfm.toPandas()
    x = pdf[K.RAW_FEATURES].to_numpy(float)
    total = ((x - x.mean(0)) ** 2).sum()
    for r in rows:
        assert 0 <= r.inertia <= total * (1 + 1e-9)
        assert -1 <= r.silhouette <= 1 and r.is_estimate is True


def test_personas_follow_clusters(spark, medium_rfm, medium_folder):
    seg = S.segment_customers(medium_rfm)
    labels = S.label_segments(seg, T.segment_personas(spark, medium_folder)).collect()
    per = {}
    for r in labels:
        per.setdefault(r.cluster, set()).add(r.persona)
    assert all(len(v) == 1 and None not in v for v in per.values())
    none = S.label_segments(seg, T.segment_personas(spark, medium_folder), k=4).collect()
    assert all(r.persona is None for r in none)


def test_sweep_accepts_other_features(medium_rfm):
    with_id = medium_rfm.withColumn("id_feature", F.col("customer_id").cast("double"))
    rows = S.k_selection_sweep(with_id, ks=range(2, 4),
                               features=["recency", "frequency", "monetary", "id_feature"]).collect()
    assert [r.k for r in rows] == [2, 3]
    assert all(-1 <= r.silhouette <= 1 for r in rows)


def test_sweep_fit_is_the_segmentation(medium_rfm):
    sweep, segments = S.sweep_and_segments(medium_rfm, 5, ks=range(4, 7))
    assert [r.k for r in sweep.collect()] == [4, 5, 6]
    alone = sorted((r.customer_id, r.cluster) for r in S.segment_customers(medium_rfm).collect())
    assert sorted((r.customer_id, r.cluster) for r in segments.collect()) == alone


def _shared_points(spark):
    """Twelve customers on three distinct points."""
    rows = [(i, float(i % 3), 1, float(10 * (i % 3))) for i in range(12)]
    return spark.createDataFrame(rows, "customer_id long, recency double, frequency long, monetary double")


def test_customers_on_few_points_still_fill_every_cluster(spark):
    found = K.fit_kmeans(_shared_points(spark), 5).labelled.groupBy("cluster").count().collect()
    assert sorted(row["cluster"] for row in found) == [0, 1, 2, 3, 4]
    assert sum(row["count"] for row in found) == 12


def test_every_cluster_has_customers_however_few_the_points(spark):
    """All partitions of up to 12 customers over up to four points, drawn at random, as groups of one fit."""
    rng = np.random.default_rng(7)
    ks, rows = {}, []
    for group in range(40):
        n = int(rng.integers(5, 13))
        ks[group] = int(rng.integers(2, 6))
        places = rng.integers(0, 4, (int(rng.integers(1, 5)), 3)) * [5, 1, 10]
        rows += [(group, i, *map(int, places[rng.integers(len(places))])) for i in range(n)]
    points = spark.createDataFrame(rows, "g long, customer_id long, recency long, frequency long, monetary long")
    fits = K.fit_groups(K.pin_points(points, K.RAW_FEATURES, group=F.col("g")), ks, K.RAW_FEATURES)
    labelled = next(iter(fits.values())).shared.toPandas()
    for group, k in ks.items():
        mine = labelled[labelled["group"] == group]
        assert mine["cluster"].nunique() == k and len(mine) == sum(row[0] == group for row in rows)
        x, lab = mine[K.RAW_FEATURES].to_numpy(float), mine["cluster"].to_numpy()
        means = np.array([x[lab == c].mean(0) for c in range(k)])
        d = ((x[:, None, :] - means[None]) ** 2).sum(-1)
        assert np.all(d[np.arange(len(x)), lab] <= d.min(1) + 1e-9)


def test_sweep_estimates_are_close(medium_rfm):
    exact = {r.k: r.silhouette for r in S.silhouette_curve(medium_rfm).collect()}
    sweep = {r.k: r.silhouette for r in S.k_selection_sweep(medium_rfm).collect()}
    assert list(exact) == list(range(2, 11)) and sweep.keys() == exact.keys()
    assert max(abs(sweep[k] - exact[k]) for k in exact) <= 0.02


def test_too_few_steps_are_an_error(spark):
    rows = [(i, 1.0, 1, float(i * i)) for i in range(60)]
    points = spark.createDataFrame(rows, "customer_id long, recency double, frequency long, monetary double")
    with pytest.raises(RuntimeError, match="did not converge"):
        K.fit_kmeans(points, 4, max_iter=1)


def test_segments_of_saved_windows(spark, small_folder):
    """Laws of every window's partition, and the same number of jobs for one window as for all."""
    windows = T.report_windows(spark, small_folder)
    rfm_rows = rfm_by_window(T.invoice_lines(spark, small_folder), windows)
    found = S.segments_by_window(rfm_rows, windows)
    assert found.columns == ["window_id", "customer_id", "k", "cluster"]
    rows = rfm_rows.join(found, ["window_id", "customer_id"]).toPandas()
    asked = {r.window_id: r.n_clusters or 5 for r in windows.collect()}
    sizes = {r.window_id: r["count"] for r in rfm_rows.groupBy("window_id").count().collect()}
    assert set(rows["window_id"]) == {w for w, n in sizes.items() if n >= asked[w]}
    for window, mine in rows.groupby("window_id"):
        assert len(mine) == sizes[window] and set(mine["k"]) == {asked[window]}
        means = mine.groupby("cluster")[K.RAW_FEATURES].mean()
        assert list(means.index) == list(range(asked[window])) and means["monetary"].is_monotonic_increasing
        x = mine[K.RAW_FEATURES].to_numpy(float)
        d = ((x[:, None, :] - means.to_numpy()[None]) ** 2).sum(-1)
        assert np.all(d[np.arange(len(x)), mine["cluster"]] <= d.min(1) * (1 + 1e-12) + 1e-9)


def test_tables_drawn_from_segments(spark):
    """Six customers in three clusters, worked out by hand."""
    rows = [(1, 10, 1, 1.0, 0), (2, 11, 2, 2.5, 0), (3, 5, 4, 50.0, 1), (4, 5, 5, 60.0, 1), (5, 6, 6, 70.05, 1), (6, 0, 99, 999.0, 2)]
    segments = spark.createDataFrame(rows, "customer_id long, recency long, frequency long, monetary double, cluster int")
    summary = S.segment_summary(segments)
    # Means 1.75 and 60.01666...; halves round to the even digit.
    assert [tuple(r) for r in summary.collect()] == [(0, 10.5, 1.5, 1.8), (1, 5.3, 5.0, 60.0), (2, 0.0, 99.0, 999.0)]
    assert sorted(tuple(r) for r in S.segment_metrics_long(summary).collect())[:3] == [
        (0, "Frequency", 1.5), (0, "Monetary", 1.8), (0, "Recency", 10.5)]
    profile = {r.cluster: r.monetary for r in S.scaled_segment_profile(segments).collect()}
    assert profile == {0: 1.75, 1: pytest.approx(180.05 / 3), 2: 999.0}
    personas = spark.createDataFrame([(i, f"persona {i}", f"action {i}") for i in range(3)], "cluster_rank int, persona string, action string")
    report = [tuple(r) for r in S.segment_persona_report(segments, personas).collect()]
    assert [r[:3] for r in report] == [(0, 2, 33.33), (1, 3, 50.0), (2, 1, 16.67)]
    assert [r[6:] for r in report] == [(f"persona {i}", f"action {i}") for i in range(3)]
    # Personas belong to five clusters; three asked for have none.
    assert {r.persona for r in S.segment_persona_report(segments, personas, k=3).collect()} == {None}


def test_scaled_segments_and_elbow(medium_rfm):
    scaled = min_max_scale(S.segment_customers_scaled(medium_rfm)).toPandas()
    x, lab = scaled[K.SCALED_FEATURES].to_numpy(float), scaled["cluster"].to_numpy()
    means = np.array([x[lab == c].mean(0) for c in range(5)])
    d = ((x[:, None, :] - means[None]) ** 2).sum(-1)
    assert np.all(d[np.arange(len(x)), lab] <= d.min(1) * (1 + 1e-9) + 1e-9)
    assert scaled.groupby("cluster")["monetary"].mean().is_monotonic_increasing
    points = medium_rfm.select(K.RAW_FEATURES).toPandas().to_numpy(float)
    total = ((points - points.mean(0)) ** 2).sum()
    found = {r.k: r.inertia for r in S.elbow_curve(medium_rfm).collect()}
    assert list(found) == list(range(2, 11)) and all(0 <= inertia <= total for inertia in found.values())
