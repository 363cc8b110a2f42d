"""Named analyses over a folder of tables.

Each function takes a session and a folder holding ``post_records``,
``post_feed`` and ``sample_lines`` (one Parquet table each) and returns the
DataFrame of one analysis with its default parameters.  ``post_records``
holds raw crawled records in the shape a JSON Lines read with the declared
schema yields; ``post_feed`` holds the lines of delivered files.

Clean posts are derived from the raw records with the load rules and a fixed
cut-off, ``AS_OF``, once per version of the input, and stored partitioned by
year; every analysis reads that table, so Catalyst prunes columns and years
at the scan.  Jobs that store tables (load, upsert, export, quarantine, saved
models) write under the session's checkpoint folder, in a fresh folder per
call.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoposts.operators import (
    cleaning,
    clustering,
    geo,
    markers,
    movements,
    nearby,
    overview,
    owners,
    ranking,
    spots,
    suggestions,
    tags,
    tiles,
    timeline,
    trends,
    versions,
    visitors,
)
from geoposts.plans import feed as feed_job
from geoposts.plans import load
from geoposts.plans.storage import lasting_root, work_path
from geoposts.sources.schema import POST_COLUMNS, RAW_COLUMNS
from geoposts.streaming.feed import read_feed_stream

# Cut-off for "posted in the future" used by every named analysis.
AS_OF = "2024-01-01 00:00:00"
MONTHLY_YEAR = 2019

def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def raw_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "post_records").select(*RAW_COLUMNS)


def feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "post_feed").select("file_name", "line_no", "delivered_at", "line")


def posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 clean post columns, cleaned once per input version and stored.

    Like the load job, the analyses share one clean table: the first call
    cleans the raw records and writes them partitioned by ``taken_year``
    under the checkpoint folder; later calls read that table.
    """
    source = f"{tables_dir.rstrip('/')}/post_records.parquet"
    root = f"{lasting_root(spark).rstrip('/')}/clean_posts"
    return load.stored_clean_posts(spark, raw_records(spark, tables_dir), source, root, AS_OF)


# Ingest and cleaning


def prepare_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    dst = work_path(spark, "prepare_posts")
    stored = load.prepare_posts(spark, raw_records(spark, tables_dir), dst, AS_OF)
    return stored.select(*POST_COLUMNS)


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.profile_columns(raw_records(spark, tables_dir))


def prune_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.prune_columns(raw_records(spark, tables_dir))


def flatten_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Pruning never removes a clean column, so it is not needed for these 19.
    return cleaning.flatten_posts(raw_records(spark, tables_dir)).select(*cleaning.CLEAN_COLUMNS)


def clean_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    flat = cleaning.flatten_posts(raw_records(spark, tables_dir)).select(*cleaning.CLEAN_COLUMNS)
    return cleaning.clean_timestamps(flat, AS_OF)


def rejected_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine table of the rows the load drops, written and read back."""
    path = work_path(spark, "rejected_posts")
    cleaning.rejected_posts(raw_records(spark, tables_dir), AS_OF).write.parquet(path)
    return spark.read.parquet(path)


def export_posts_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = work_path(spark, "export_posts_csv")
    load.export_csv(posts(spark, tables_dir), path)
    return load.read_csv_posts(spark, path)


def current_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.current_posts(posts(spark, tables_dir))


def feed_upsert_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    # A stream reads folders and patterns; the pattern also fits a table that is a single file.
    deliveries = read_feed_stream(spark, f"{tables_dir.rstrip('/')}/post_feed.parquet*")
    root = work_path(spark, "feed_upsert_posts")
    return feed_job.upsert_feed(spark, root, deliveries, AS_OF, records=raw_records(spark, tables_dir))


# Overview and geography


def dataset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overview.dataset_summary(posts(spark, tables_dir))


def approx_dataset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overview.dataset_summary(posts(spark, tables_dir), approx=True)


def preview_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overview.preview(posts(spark, tables_dir), 20)


def post_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overview.post_locations(posts(spark, tables_dir), 100)


def place_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.place_bounds(posts(spark, tables_dir), 4)


def place_bounds_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.place_bounds(posts(spark, tables_dir), None)


def place_polygons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.place_polygons(geo.place_bounds(posts(spark, tables_dir), 4))


def top_posts_each(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.top_posts(posts(spark, tables_dir), 10, "each")


def top_posts_any(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.top_posts(posts(spark, tables_dir), 10, "any")


def top_posts_photo(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.top_posts(posts(spark, tables_dir), 10, "photo")


def top_posts_video(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.top_posts(posts(spark, tables_dir), 10, "video")


def top_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.top_owners(posts(spark, tables_dir), 3)


def top_owners_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.top_owners(posts(spark, tables_dir), None)


def owner_itineraries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.owner_itineraries(posts(spark, tables_dir), 3, 10)


def owner_itineraries_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.owner_itineraries(posts(spark, tables_dir), None, 10)


def owner_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.owner_routes(geo.owner_itineraries(posts(spark, tables_dir), 3, 10))


def owner_routes_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.owner_routes(geo.owner_itineraries(posts(spark, tables_dir), None, 10))


def map_markers_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return markers.map_markers(overview.post_locations(posts(spark, tables_dir), 100), "location")


def map_markers_corner(spark: SparkSession, tables_dir: str) -> DataFrame:
    return markers.map_markers(geo.place_polygons(geo.place_bounds(posts(spark, tables_dir), 4)), "corner")


def map_markers_post(spark: SparkSession, tables_dir: str) -> DataFrame:
    return markers.map_markers(ranking.top_posts(posts(spark, tables_dir), 10, "each"), "post")


def map_markers_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    return markers.map_markers(geo.owner_itineraries(posts(spark, tables_dir), 3, 10), "stop")


# Tags, time and owners


def tag_stats_by_uses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tags.tag_stats(posts(spark, tables_dir), 20, "n_uses", 0)


def tag_stats_by_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tags.tag_stats(posts(spark, tables_dir), 20, "mean_views", 0)


def tag_stats_more_than(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tags.tag_stats(posts(spark, tables_dir), 20, "n_uses", 50)


def tag_stats_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tags.tag_stats(posts(spark, tables_dir), None, "n_uses", 0)


def approx_tag_uses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tags.approx_tag_uses(posts(spark, tables_dir))


def available_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeline.available_years(posts(spark, tables_dir))


def monthly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeline.monthly_stats(posts(spark, tables_dir), MONTHLY_YEAR)


def monthly_stats_all_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeline.monthly_stats_all_years(posts(spark, tables_dir))


def recent_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return owners.recent_owners(posts(spark, tables_dir), 20)


def recent_owners_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return owners.recent_owners(posts(spark, tables_dir), None)


def owner_top_tagset(spark: SparkSession, tables_dir: str) -> DataFrame:
    return owners.owner_top_tagset(posts(spark, tables_dir))


def owner_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return owners.owner_report(posts(spark, tables_dir), 20)


# Spatial clustering


def cluster_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clustering.cluster_locations(posts(spark, tables_dir), 5, 42)


def cluster_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clustering.cluster_summary(clustering.cluster_locations(posts(spark, tables_dir), 5, 42))


def cluster_silhouette(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clustering.cluster_silhouette(clustering.cluster_locations(posts(spark, tables_dir), 5, 42))


def cluster_heat_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clustering.heat_points(clustering.cluster_locations(posts(spark, tables_dir), 5, 42), 100)


def silhouette_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clustering.silhouette_sweep(posts(spark, tables_dir))


def map_markers_centroid(spark: SparkSession, tables_dir: str) -> DataFrame:
    clustered = clustering.cluster_locations(posts(spark, tables_dir), 5, 42)
    return markers.map_markers(clustering.cluster_summary(clustered), "centroid")


def map_markers_heat(spark: SparkSession, tables_dir: str) -> DataFrame:
    clustered = clustering.cluster_locations(posts(spark, tables_dir), 5, 42)
    return markers.map_markers(clustering.heat_points(clustered, 100), "heat")


def cluster_map(clustered: DataFrame, n: int = 100) -> tuple[DataFrame, float | None]:
    """Centroid and heat-point markers of one clustering, and its silhouette."""
    centroids = markers.map_markers(clustering.cluster_summary(clustered), "centroid")
    heat = markers.map_markers(clustering.heat_points(clustered, n), "heat")
    rows = centroids.select(F.lit("centroid").alias("kind"), *markers.MARKER_COLUMNS).unionByName(
        heat.select(F.lit("heat").alias("kind"), *markers.MARKER_COLUMNS)
    )
    silhouette = clustering.cluster_silhouette(clustered).first()["silhouette"]
    return rows, silhouette


def cluster_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole cluster-map job: all markers, each with the silhouette of the clustering."""
    rows, silhouette = cluster_map(clustering.cluster_locations(posts(spark, tables_dir), 5, 42), 100)
    return rows.withColumn("silhouette", F.lit(silhouette).cast("double"))


def latest_feed_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current clean version of every post delivered by the feed (batch form of the ingest)."""
    return feed_job.latest_feed_posts(feed_lines(spark, tables_dir), AS_OF)


def feed_top_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most viewed photos and videos among fed posts, by each post's current version."""
    return ranking.top_posts(feed_job.latest_feed_posts(feed_lines(spark, tables_dir), AS_OF), 10, "each")


def assign_feed_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on the dump, save the model, then score the fed posts with the saved model."""
    features = clustering.fit_layout(clustering.distinct_points(posts(spark, tables_dir)))
    try:
        model = clustering.fit_kmeans(features, 5, 42)
    finally:
        features.unpersist()
    path = work_path(spark, "assign_feed_clusters", "model")
    model.save(path)
    saved = KMeansModel.load(path)
    fed = feed_job.latest_feed_posts(feed_lines(spark, tables_dir), AS_OF)
    return clustering.assign_points(fed.select("post_id", "latitude", "longitude"), saved)


def place_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.place_popularity(posts(spark, tables_dir))


def owner_place_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return owners.owner_place_reach(posts(spark, tables_dir))


def monthly_owner_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return owners.monthly_owner_activity(posts(spark, tables_dir))


def fill_missing_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store all posts with missing places filled in from near posts, and list those that had none."""
    path = work_path(spark, "fill_missing_places")
    repaired = nearby.fill_missing_places(posts(spark, tables_dir), max_km=1.0)
    repaired.write.partitionBy("taken_year").parquet(path)
    stored = spark.read.parquet(path).where("place_filled")
    return stored.select("post_id", "latitude", "longitude", "place_id", "distance_km")


def tag_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tags.tag_pairs(posts(spark, tables_dir))


def suggest_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five tags for every post from 2021 on, learned from the posts before."""
    return suggestions.suggest_tags(current_posts(spark, tables_dir), "2021-01-01 00:00:00", n=5)


def owner_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movements.owner_trips(posts(spark, tables_dir), max_gap_hours=72)


def place_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movements.place_flows(posts(spark, tables_dir))


def map_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tiles.map_tiles(posts(spark, tables_dir), max_zoom=16)


def cluster_tag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clustering.cluster_tag_profile(posts(spark, tables_dir), 5, 42, 20)


def tag_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.tag_trends(posts(spark, tables_dir), 20)


def photo_spots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spots.photo_spots(posts(spark, tables_dir), zoom=16)


def locals_and_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visitors.locals_and_visitors(posts(spark, tables_dir), max_km=50.0, min_days=30)
