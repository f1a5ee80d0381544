import datetime as dt
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillcast.operators import kmeans as km
from tillcast.operators import pca as pc
from tillcast.operators import report as rp
from tillcast.operators.scaling import standardize
from tillcast.operators.silhouette import silhouette_estimate, silhouette_values
from tillcast.functions.ordering import with_position
from tillcast.functions.timeutil import utc_date
from tillcast.plans.segmentation import candidate_ks, kmeans_assign, TooFewStores


def points(spark, X, ids=None, col="z"):
    ids = ids if ids is not None else list(range(1, len(X) + 1))
    return spark.createDataFrame([(int(i), [float(v) for v in x]) for i, x in zip(ids, X)],
                                 f"store_id bigint, {col} array<double>")


def brute_silhouette(X, labels):
    D = np.sqrt(((X[:, None, :] - X[None, :, :]) ** 2).sum(-1))
    s = []
    for i in range(len(X)):
        own = labels == labels[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = D[i, own].sum() / (own.sum() - 1)
        b = min(D[i, labels == c].mean() for c in set(labels) if c != labels[i])
        s.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return np.array(s)


def test_standardize_population_sd(spark):
    out = standardize(points(spark, [[1, 8], [3, 8]], col="features")).orderBy("store_id").collect()
    assert [r["z"] for r in out] == [[-1.0, 0.0], [1.0, 0.0]]


def test_silhouette_six_points(spark):
    X = [[0, 0], [0, 1], [1, 0], [5, 5], [6, 5], [9, 9]]
    labels = [0, 0, 0, 1, 1, 2]
    p = points(spark, X)
    lab = spark.createDataFrame([(i + 1, [c]) for i, c in enumerate(labels)], "store_id bigint, labels array<int>")
    s = silhouette_values(p, lab, 6).groupBy().agg(F.avg("s")).first()[0]
    assert s == pytest.approx(0.688721, abs=1e-6)


def test_blocked_silhouette_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    X = np.vstack([rng.normal(0, 1, (40, 3)), rng.normal(4, 1, (30, 3)), rng.normal([0, 5, 0], 1, (9, 3))])
    labels = np.r_[np.zeros(40, int), np.ones(30, int), np.full(9, 2)]
    labels[5] = 1
    p = points(spark, X)
    lab = spark.createDataFrame([(i + 1, [int(c), int(c == 0)]) for i, c in enumerate(labels)],
                                "store_id bigint, labels array<int>")
    got = silhouette_values(p, lab, len(X), block_size=16).where("q = 0").orderBy("store_id").toPandas()
    np.testing.assert_allclose(got["s"], brute_silhouette(X, labels), rtol=1e-9, atol=1e-12)
    got1 = silhouette_values(p, lab, len(X), block_size=16).where("q = 1").groupBy().agg(F.avg("s")).first()[0]
    assert got1 == pytest.approx(brute_silhouette(X, (labels == 0).astype(int)).mean())
    est = silhouette_estimate(p, lab).where("q = 0").groupBy().agg(F.avg("s")).first()[0]
    assert abs(est - brute_silhouette(X, labels).mean()) < 0.05


def test_kmeans_small_case(spark):
    p = points(spark, [[0], [1], [2], [10], [11]])
    labels, inertia, _ = km.kmeans_sweep(p, [2], 10, 42)
    got = [r["cluster"] for r in labels.orderBy("store_id").collect()]
    assert got == [0, 0, 0, 1, 1] and inertia[2] == pytest.approx(2.5)


def test_planted_blobs_recovered(spark):
    rng = np.random.default_rng(11)
    centres = [np.zeros(5), np.full(5, 10.0), np.r_[np.full(3, -10.0), np.zeros(2)]]
    sizes = [50, 30, 20]
    X = np.vstack([rng.normal(c, 1, (n, 5)) for c, n in zip(centres, sizes)])
    X = np.hstack([X, np.full((len(X), 1), 3.0)])
    truth = np.repeat([0, 1, 2], sizes)
    ids = list(rng.permutation(len(X)) + 100)
    f = points(spark, X, ids, col="features")
    z = standardize(f)
    ks = candidate_ks(len(X))
    labels, inertia, _ = km.kmeans_sweep(z, ks, 10, 42)
    lab = labels.where("k = 3").toPandas().set_index("store_id").loc[ids, "cluster"].to_numpy()
    assert all(len(set(lab[truth == t])) == 1 for t in range(3)) and len(set(lab)) == 3
    assert list(np.bincount(lab)) == [50, 30, 20]
    from tillcast.plans.segmentation import sweep_scores
    scores = sweep_scores(z, labels, ks, len(X))
    assert max(scores, key=lambda k: (scores[k], -k)) == 3
    zz = np.vstack([np.asarray(r["z"]) for r in z.orderBy("store_id").collect()])
    # every store is at least as near to its own cluster mean as to any other
    by_id = labels.where("k = 3").orderBy("store_id").toPandas()["cluster"].to_numpy()
    means = np.vstack([zz[by_id == c].mean(0) for c in range(3)])
    d = ((zz[:, None, :] - means[None]) ** 2).sum(-1)
    assert (d[np.arange(len(zz)), by_id] <= d.min(1) + 1e-9).all()


def test_kmeans_from_centroids_matches_numpy(spark):
    rng = np.random.default_rng(3)
    X = rng.normal(0, 1, (60, 4))
    ids = list(range(500, 560))
    got = km.kmeans_from_centroids(points(spark, X, ids), 4).orderBy("store_id").toPandas()
    C = X[:4].copy()
    prev = None
    passes = 0
    while passes < 300:
        passes += 1
        lab = ((X[:, None] - C[None]) ** 2).sum(-1).argmin(1)
        if prev is not None and (lab == prev).all():
            break
        for c in range(4):
            if (lab == c).any():
                C[c] = X[lab == c].mean(0)
        prev = lab
    assert got["cluster"].tolist() == lab.tolist()
    assert set(got["iterations"]) == {passes}


def test_too_few_stores():
    assert candidate_ks(4) == [2, 3]
    with pytest.raises(TooFewStores):
        candidate_ks(2)


def test_pca_three_points(spark):
    z = standardize(points(spark, [[1, 1], [2, 2], [3, 3]], col="features"))
    loadings, eigen, ratios, means = pc.fit_pca(z)
    proj = pc.project(z, loadings, means).orderBy("store_id").toPandas()
    np.testing.assert_allclose(proj["pca1"], [-1.7320508, 0, 1.7320508], atol=1e-6)
    assert ratios[0] == pytest.approx(1.0)
    assert eigen[0] == pytest.approx(3.0)


def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(5)
    X = rng.normal(0, 1, (30, 4)) @ rng.normal(0, 1, (4, 4))
    z = standardize(points(spark, X, col="features"))
    zz = np.vstack([np.asarray(r["z"]) for r in z.orderBy("store_id").collect()])
    w, v = np.linalg.eigh(np.cov(zz.T))
    order = np.argsort(w)[::-1]
    w, v = w[order], v[:, order]
    for j in range(2):
        if v[np.argmax(np.abs(v[:, j])), j] < 0:
            v[:, j] = -v[:, j]
    loadings, eigen, ratios, means = pc.fit_pca(z)
    np.testing.assert_allclose(eigen, w[:2], rtol=1e-8)
    np.testing.assert_allclose(ratios, w[:2] / w.sum(), rtol=1e-8)
    proj = pc.project(z, loadings, means).orderBy("store_id").toPandas()
    np.testing.assert_allclose(proj[["pca1", "pca2"]].to_numpy(), (zz - zz.mean(0)) @ v[:, :2], atol=1e-8)


def test_report_rules(spark):
    df = spark.createDataFrame([(1, 0, 0.125), (2, 1, 1.015), (3, 2, 2.675)], "store_id bigint, cluster int, x double")
    from tillcast.functions.numeric import round_half_even
    got = [r[0] for r in df.orderBy("store_id").select(round_half_even(F.col("x"))).collect()]
    assert got == [0.12, 1.01, 2.68]
    seg = spark.createDataFrame([(2, "b", 0), (1, "a", 0), (3, "a", 0)], "store_id bigint, store_name string, cluster int")
    m = rp.cluster_members(seg).first()
    assert m["members"] == "a, a, b" and m["n_stores"] == 3


def test_box_stats(spark):
    rows = [(i, 0, float(v), float(v), float(v), float(v)) for i, v in enumerate([1, 2, 3, 4, 100])]
    df = spark.createDataFrame(rows, "store_id bigint, cluster int, revenue_per_day double, "
                                     "avg_basket_value double, profit_margin double, total_stock double")
    r = rp.cluster_box_stats(df).where("metric = 'total_stock'").first()
    assert (r["q1"], r["median"], r["q3"], r["whisker_low"], r["whisker_high"], r["n_outliers"]) == (2, 3, 4, 1, 4, 1)
    a = rp.cluster_box_stats(df, approximate=True).where("metric = 'total_stock'").first()
    assert a["n_outliers"] == 1
    out = rp.cluster_outliers(df).where("metric = 'total_stock'").collect()
    assert [(o["value"], o["side"]) for o in out] == [(100.0, "high")]


def test_formatted_summary(spark):
    df = spark.createDataFrame([(0, -1234.5, 1234.45, 51.25), (1, 2.5, 0.05, 1234.5)],
                               "cluster int, revenue_per_day double, units_per_day double, profit_margin double")
    got = {r["cluster"]: r for r in rp.formatted_summary(df).collect()}
    assert got[0]["revenue_text"] == "€-1,234" and got[0]["margin_text"] == "51.2%"
    assert got[1]["revenue_text"] == "€2" and got[1]["margin_text"] == "1234.5%"
    assert got[0]["units_text"] == f"{1234.45:,.1f}" and got[1]["units_text"] == f"{0.05:,.1f}"


def test_transitions_of_a_segmentation_with_itself_are_the_diagonal(spark, sf001):
    import datetime as dt

    from tillcast.plans import segmentation as sg
    from tillcast.sources.star import load_star

    seg = sg.segment(load_star(spark, sf001))
    out = sg.transitions_frame(seg, seg, dt.date(2020, 1, 1)).toPandas()
    sizes = seg.labels.groupBy("cluster").count().toPandas().set_index("cluster")["count"]
    assert (out["earlier_cluster"] == out["later_cluster"]).all()
    assert (out["share_of_earlier"] == 1.0).all()
    assert dict(zip(out["later_cluster"], out["n_stores"])) == sizes.to_dict()
    assert (out["earlier_k"] == seg.best_k).all() and (out["later_k"] == seg.best_k).all()


def test_snapshot_keeps_lines_up_to_the_cutoff(spark, odd):
    from tillcast.plans import segmentation as sg
    from tillcast.sources.star import load_star

    star = load_star(spark, odd)
    cutoff = sg.last_sales_day(star).replace(day=1)
    known = star.fact_sales.join(star.dim_date.where("full_date is not null"), "date_id")
    assert sg.snapshot(star, dt.date.max).fact_sales.count() == known.count()
    early = sg.snapshot(star, cutoff).fact_sales.join(star.dim_date, "date_id")
    in_time = known.where((F.col("full_date") <= F.lit(cutoff)) & (utc_date(F.col("loaded_at")) <= F.lit(cutoff)))
    assert 0 < early.count() == in_time.count() < known.where(F.col("full_date") <= F.lit(cutoff)).count()


def test_cluster_transitions_count_every_store_once(spark, sf001):
    from tillcast.plans import segmentation as sg
    from tillcast.sources.star import load_star

    out = sg.cluster_transitions(spark, sf001).toPandas()
    later = sg.segment(sg.snapshot(load_star(spark, sf001), dt.date.max))
    assert out["n_stores"].sum() == later.labels.count()
    assert set(out["later_cluster"]) <= set(range(later.best_k))
    shares = out.groupby(out["earlier_cluster"].fillna(-1))["share_of_earlier"].sum()
    assert np.allclose(shares.to_numpy(), 1.0)


def test_positions_survive_moved_partitions(spark):
    rows = spark.createDataFrame([(i, f"n{i * 7 % 50:02}") for i in range(50)], "store_id int, name string")
    placed = with_position(rows, [F.col("name")], partitions=8)
    for moved in (placed, placed.coalesce(1), placed.repartition(5), placed.union(placed.limit(0))):
        got = [r["position"] for r in moved.orderBy("name").collect()]
        assert got == list(range(1, 51))


@pytest.mark.parametrize("approximate", [False, True])
def test_box_statistics_of_five_values(spark, approximate):
    rows = [(i, 0, float(v)) for i, v in enumerate((4, 100, 1, 3, 2))] + [(9, 1, 7.0)]
    frame = spark.createDataFrame(rows, "store_id long, cluster int, v double")
    frame = frame.select("store_id", "cluster", *[F.col("v").alias(m) for m in rp.BOX_METRICS])
    got = {(r["cluster"], r["metric"]): r for r in rp.cluster_box_stats(frame, approximate).collect()}
    assert len(got) == 8
    for m in rp.BOX_METRICS:
        assert tuple(got[0, m])[2:] == (5, 2.0, 3.0, 4.0, 1.0, 4.0, 1)
        assert tuple(got[1, m])[2:] == (1, 7.0, 7.0, 7.0, 7.0, 7.0, 0)
    out = rp.cluster_outliers(frame).collect()
    assert [(r["store_id"], r["side"]) for r in out] == [(1, "high")] * 4


def test_estimated_quartiles_stay_within_a_hundredth_of_a_rank(spark):
    values = np.random.default_rng(2).lognormal(size=3000)
    frame = spark.createDataFrame([(i, 0, float(v)) for i, v in enumerate(values)], "store_id long, cluster int, v double")
    frame = frame.select("store_id", "cluster", *[F.col("v").alias(m) for m in rp.BOX_METRICS])
    row = rp.cluster_box_stats(frame, True).first()
    exact = rp.cluster_box_stats(frame, False).first()
    for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
        assert exact[name] == pytest.approx(np.quantile(values, p))
        assert np.quantile(values, p - 0.01) <= row[name] <= np.quantile(values, p + 0.01)


def test_labels_do_not_depend_on_partitions(spark):
    rng = np.random.default_rng(5)
    X = np.vstack([rng.normal(c, 0.5, (30, 3)) for c in (0, 3, 7)])
    p = points(spark, X)
    got = [sorted(map(tuple, km.kmeans_sweep(p.repartition(n), [3], 3)[0].select("store_id", "cluster").collect()))
           for n in (1, 8, 100)]
    assert got[0] == got[1] == got[2]


def test_impossible_number_of_clusters(spark, sf001):
    with pytest.raises(ValueError):
        kmeans_assign(spark, sf001, k=50)


def test_reports_take_stored_labels(spark, sf001, monkeypatch):
    from tillcast.operators.features import store_features
    from tillcast.plans import segmentation as sg
    from tillcast.sources.star import load_star

    def no_segmentation(*_, **__):
        raise AssertionError("the labels were given")

    monkeypatch.setattr(sg, "segment", no_segmentation)
    stores = store_features(load_star(spark, sf001)).select("store_id").toPandas()["store_id"]
    labels = spark.createDataFrame([(int(i), int(i) % 2) for i in stores], "store_id long, cluster int")
    summary = {r["cluster"]: r["n_stores"] for r in sg.cluster_summary(spark, sf001, labels).collect()}
    assert summary == {c: sum(int(i) % 2 == c for i in stores) for c in (0, 1)}
    mean = {r["cluster"]: r["revenue_per_day"] for r in sg.cluster_profile(spark, sf001, labels).collect()}
    charts = sg.segmentation_chart_data(spark, sf001, labels).toPandas()
    assert set(charts["chart"]) == {"profile", "category_mix", "box"} and len(mean) == 2
    assert (charts.groupby(["chart", "item", "statistic"])["cluster"].nunique() == 2).all()
    assert set(charts[charts["item"] == "total_stock"]["label"]) == {"total_stock", "Total Stock"}
    assert sg.cluster_daily_units(spark, sf001, labels).agg({"n_stores": "max"}).first()[0] <= len(stores)


def test_distances_need_little_memory_beside_the_result():
    rng = np.random.default_rng(3)
    left, right = rng.random((1500, 40)), rng.random((2000, 40))
    tracemalloc.start()
    found = km.sq_distances(left, right)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 2 * found.nbytes
    expected = ((left[::500, None] - right[None, ::400]) ** 2).sum(axis=2)
    np.testing.assert_allclose(found[::500, ::400], expected, rtol=1e-12)


def test_nearest_centres_need_exact_distances_for_ties_only(monkeypatch):
    rng = np.random.default_rng(3)
    X = rng.normal(size=(5000, 27))
    centers = [X[rng.choice(len(X), k, replace=False)] for k in range(2, 11)]
    # The last set holds one centre twice, and a row half way between two others.
    centers.append(np.vstack([centers[3][:1], np.eye(27)[:1] * 9, np.eye(27)[1:2] * 9, centers[3][:1]]))
    X[7] = (np.eye(27)[0] + np.eye(27)[1]) * 9
    exact, rows = km.sq_distances, []

    def counted(points, C):
        rows.append((len(points), C is centers[-1]))
        return exact(points, C)

    monkeypatch.setattr(km, "sq_distances", counted)
    found = km.nearest(X, centers)
    for C, labels in zip(centers, found):
        assert (labels == exact(X, C).argmin(axis=1)).all()
    assert found[-1][7] == 1 and 3 not in found[-1]
    assert sum(n for n, tied in rows if not tied) < 10
