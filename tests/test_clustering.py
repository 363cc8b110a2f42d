"""Clustering laws: sizes, nearest centres, numbering and the silhouette."""

import pytest
from pyspark.sql import functions as F

from builders import post, posts_df
from geoposts.operators import clustering
from geoposts.plans import queries


@pytest.fixture(scope="module")
def clustered(spark, data_root):
    return clustering.cluster_locations(queries.posts(spark, f"{data_root}/sf0.01"), 5, 42).cache()


def test_points_are_distinct_locations(spark, data_root, clustered):
    posts = queries.posts(spark, f"{data_root}/sf0.01")
    located = posts.where("latitude IS NOT NULL AND longitude IS NOT NULL")
    assert clustered.count() == located.select("latitude", "longitude").distinct().count()
    sizes = clustering.cluster_summary(clustered).collect()
    assert sum(r.n_locations for r in sizes) == clustered.count()
    assert all(r.n_locations >= 1 for r in sizes)


def test_numbering_follows_centres_and_points_take_nearest(clustered):
    centres = clustering.cluster_summary(clustered).orderBy("cluster").collect()
    assert [r.cluster for r in centres] == list(range(len(centres)))
    assert [(r.center_lat, r.center_lon) for r in centres] == sorted((r.center_lat, r.center_lon) for r in centres)
    best = None
    for r in centres:
        d = (F.col("latitude") - r.center_lat) ** 2 + (F.col("longitude") - r.center_lon) ** 2
        best = d if best is None else F.least(best, d)
    own = (F.col("latitude") - F.col("center_lat")) ** 2 + (F.col("longitude") - F.col("center_lon")) ** 2
    assert clustered.where(own > best + 1e-9).count() == 0


def test_silhouette_matches_pairwise_definition(spark):
    rows = [post(i, latitude=float(lat), longitude=float(lon), views=i) for i, (lat, lon) in enumerate(
        [(0, 0), (0, 1), (1, 0), (10, 10), (10, 11), (30, 30)])]
    pts = posts_df(spark, rows).select("post_id", "views", "latitude", "longitude")
    labelled = pts.withColumn("cluster", F.when(F.col("latitude") < 5, 0).when(F.col("latitude") < 20, 1).otherwise(2))
    got = clustering.cluster_silhouette(labelled).first()
    data = [(r.latitude, r.longitude, r.cluster) for r in labelled.collect()]

    def d(p, q):
        return (p[0] - q[0]) ** 2 + (p[1] - q[1]) ** 2

    clusters = {c: [q for q in data if q[2] == c] for c in {q[2] for q in data}}
    scores = []
    for p in data:
        same = [q for q in clusters[p[2]] if q is not p]
        if not same:
            scores.append(0.0)
            continue
        a = sum(d(p, q) for q in same) / len(same)
        b = min(sum(d(p, q) for q in grp) / len(grp) for c, grp in clusters.items() if c != p[2])
        scores.append((b - a) / max(a, b))
    assert got.n_clusters == 3
    assert got.silhouette == pytest.approx(sum(scores) / len(scores), abs=1e-9)


def test_one_cluster_has_no_silhouette(spark):
    pts = posts_df(spark, [post(1), post(2, latitude=2.0)]).select("post_id", "views", "latitude", "longitude")
    row = clustering.cluster_silhouette(pts.withColumn("cluster", F.lit(0))).first()
    assert (row.n_clusters, row.silhouette) == (1, None)


def test_fewer_points_than_k(spark):
    df = posts_df(spark, [post(1, latitude=1.0), post(2, latitude=2.0), post(3, latitude=3.0)])
    out = clustering.cluster_locations(df, 5)
    assert out.select("cluster").distinct().count() <= 3


def test_sweep_scores_in_range(spark, data_root):
    scores = clustering.silhouette_sweep(queries.posts(spark, f"{data_root}/sf0.001"), (3, 5)).collect()
    assert [r.k for r in scores] == [3, 5]
    assert all(-1 <= r.silhouette <= 1 for r in scores)


def test_feed_posts_take_nearest_saved_centre(spark, data_root):
    out = queries.assign_feed_clusters(spark, f"{data_root}/sf0.001")
    assert out.count() == out.select("post_id").distinct().count()
    assert out.where("cluster IS NULL").count() == 0


def test_converged_centres_are_means_of_their_points(spark, data_root, clustered):
    means = clustered.groupBy("cluster", "center_lat", "center_lon").agg(
        F.avg("latitude").alias("m_lat"), F.avg("longitude").alias("m_lon")
    )
    worst = means.select(
        F.max(F.greatest(F.abs(F.col("m_lat") - F.col("center_lat")), F.abs(F.col("m_lon") - F.col("center_lon"))))
    ).first()[0]
    assert worst <= 1e-3


def test_heat_points_for_any_n(spark, clustered):
    best = spark_rows_of(clustering.heat_points(clustered, 40).select("cluster", "rank", "post_id"))
    more = clustering.heat_points(clustered, 2000)
    assert spark_rows_of(more.where("rank <= 40").select("cluster", "rank", "post_id")) == best
    assert clustering.heat_points(clustered.limit(0), 2000).count() == 0


def test_a_tie_goes_to_the_lower_cluster(spark):
    centres = [(1, 0.0, 0.0), (2, 0.0, 2.0)]
    posts = posts_df(spark, [post(i, latitude=lat, longitude=lon) for i, lat, lon in centres])
    between = posts_df(spark, [post(3, latitude=0.0, longitude=1.0)])
    features = clustering.fit_layout(clustering.distinct_points(posts))
    for seed in range(4):
        model = clustering.fit_kmeans(features, 2, seed)
        assert clustering.assign_points(between, model).first()["cluster"] == 0
    features.unpersist()


def test_a_clustering_leaves_nothing_cached(spark):
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    clustering.cluster_locations(posts_df(spark, [post(i, latitude=float(i)) for i in range(6)]), 2)
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == before


def spark_rows_of(df):
    from compare import spark_rows

    return spark_rows(df)
