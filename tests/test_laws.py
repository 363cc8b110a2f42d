"""Laws of the map jobs, the saved model, and the monthly report."""

import datetime as dt
from collections import Counter

from pyspark.ml.clustering import KMeansModel
from pyspark.sql import functions as F

from geoposts.operators import clustering, markers, timeline
from geoposts.plans import feed as feed_job
from geoposts.plans import queries


def test_cluster_map_rows(spark, data_root):
    posts = queries.posts(spark, f"{data_root}/sf0.01")
    clustered = clustering.cluster_locations(posts, 5, 42)
    rows, silhouette = queries.cluster_map(clustered, 100)
    sizes = {r.cluster: r.n_locations for r in clustering.cluster_summary(clustered).collect()}
    kinds = {k: n for k, n in rows.groupBy("kind").count().collect()}
    assert kinds["centroid"] == len(sizes)
    heat = rows.where("kind = 'heat'").groupBy("label").count().collect()
    assert {int(r.label): r["count"] for r in heat} == {c: min(50, n) for c, n in sizes.items()}
    assert -1 <= silhouette <= 1
    expected = clustering.cluster_silhouette(clustered).first().silhouette
    assert silhouette == expected


def test_cluster_map_reports_the_silhouette(spark, data_root):
    tables = f"{data_root}/sf0.001"
    markers_of_map = queries.cluster_heatmap(spark, tables)
    assert markers_of_map.columns == ["kind", *markers.MARKER_COLUMNS, "silhouette"]
    expected = queries.cluster_silhouette(spark, tables).first().silhouette
    assert {r.silhouette for r in markers_of_map.collect()} == {expected}


def test_tag_profile_counts_all_posts_of_a_cluster(spark, data_root):
    posts = queries.posts(spark, f"{data_root}/odd")
    clusters = {(r.latitude, r.longitude): r for r in clustering.cluster_locations(posts, 5, 42).collect()}
    uses = {}
    for r in posts.select("latitude", "longitude", "tags").collect():
        if r.latitude is not None and r.longitude is not None:
            held = uses.setdefault(clusters[r.latitude, r.longitude].cluster, Counter())
            held.update(tag for tag in r.tags if tag is not None)
    centres = {r.cluster: (r.center_lat, r.center_lon) for r in clusters.values()}
    expected = []
    for cluster, held in uses.items():
        best = sorted(held.items(), key=lambda use: (-use[1], use[0].encode()))[:20]
        expected += [(cluster, *centres[cluster], rank, tag, n) for rank, (tag, n) in enumerate(best, 1)]
    assert sorted(map(tuple, clustering.cluster_tag_profile(posts, 5, 42, 20).collect())) == sorted(expected)


def test_heat_and_centroid_markers(spark, data_root):
    clustered = clustering.cluster_locations(queries.posts(spark, f"{data_root}/sf0.001"), 5, 42)
    centroids = markers.map_markers(clustering.cluster_summary(clustered), "centroid").collect()
    assert all(r.color == "cyan" and r.label.startswith("C") for r in centroids)
    assert all(r.caption.startswith(f"Centroid of cluster {r.label[1:]} with ") for r in centroids)
    heat = markers.map_markers(clustering.heat_points(clustered, 100), "heat").collect()
    palette = ["red", "orange", "yellow", "green", "blue"]
    assert all(r.color == palette[int(r.label)] for r in heat)


def test_saved_model_scores_feed_by_nearest_centre(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    features = clustering.fit_layout(clustering.distinct_points(queries.posts(spark, tables)))
    model = clustering.fit_kmeans(features, 5, 42)
    model.save(f"{scratch}/model")
    saved = KMeansModel.load(f"{scratch}/model")
    centres = [(lat, lon) for _, lat, lon in clustering.ordered_centers(saved)]
    fed = feed_job.latest_feed_posts(queries.feed_lines(spark, tables), "2024-01-01 00:00:00")
    scored = clustering.assign_points(fed.select("post_id", "latitude", "longitude"), saved).collect()
    assert len(scored) == fed.where("latitude IS NOT NULL AND longitude IS NOT NULL").count()
    for r in scored:
        d = [(r.latitude - a) ** 2 + (r.longitude - b) ** 2 for a, b in centres]
        assert d[r.cluster] <= min(d) + 1e-9


def test_monthly_counts_sum_to_year(spark, data_root):
    posts = queries.posts(spark, f"{data_root}/odd")
    for year in (2005, 2019):
        months = timeline.monthly_stats(posts, year).collect()
        in_year = posts.where(F.year("date_taken") == year).count()
        assert sum(r.n_posts for r in months) == in_year
    every = timeline.monthly_stats_all_years(posts)
    years = [r.year for r in timeline.available_years(posts).collect()]
    assert every.count() == 12 * len(years)
    assert every.agg(F.sum("n_posts")).first()[0] == posts.where("date_taken IS NOT NULL").count()


def test_recent_owner_times(spark):
    from builders import post, posts_df
    from geoposts.operators import owners

    day = dt.datetime(2021, 1, 1)
    rows = [post(1, owner="a", date_posted=day), post(2, owner="b", date_posted=None), post(3, owner=None)]
    got = owners.recent_owners(posts_df(spark, rows), None).collect()
    assert [(r.owner_label, r.owner) for r in got] == [("U1", "a"), ("U2", "b")]
