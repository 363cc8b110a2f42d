"""Aggregates kept current over a stream of raw posts.

Raw records arrive as JSON Lines files; each row is cleaned on arrival with
the load rules (cleaning is row by row, so it needs no state).  Each report
keeps a small mergeable state per key in Spark's state store:

``summary``   per place, per owner and overall: rows, photos, videos
``monthly``   per (year, month) taken: rows, views sum, views count
``tags``      per whole tag list: rows, views sum, views count
``owners``    per owner: rows, views sum, views count, latest time posted
``places``    per place: bounds of located rows

There is no watermark: a late row still updates its old key.  The final
report is computed from the newest state of every key, so it equals the batch
report over the same rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoposts.operators.cleaning import clean_posts
from geoposts.operators.owners import label_recent
from geoposts.operators.tags import tag_stats_from_lists
from geoposts.operators.timeline import calendar_fill
from geoposts.sources.schema import POST_COLUMNS, RAW_SCHEMA
from geoposts.streaming.sinks import latest, start_upserts


def read_raw_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw post files as a stream, read with the declared schema."""
    reader = spark.readStream.schema(RAW_SCHEMA).option("mode", "PERMISSIVE")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.json(path)


def summary_state(posts: DataFrame) -> DataFrame:
    dims = F.explode(
        F.array(
            F.struct(F.lit("place").alias("kind"), F.col("place_id").alias("key")),
            F.struct(F.lit("owner").alias("kind"), F.col("owner").alias("key")),
            F.struct(F.lit("all").alias("kind"), F.lit(None).cast("string").alias("key")),
        )
    )
    rows = posts.select(dims.alias("d"), "media").select("d.kind", "d.key", "media")
    return rows.groupBy("kind", "key").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("media") == "photo").alias("photos"),
        F.count_if(F.col("media") == "video").alias("videos"),
    )


def summary_report(state: DataFrame) -> DataFrame:
    return state.agg(
        F.coalesce(F.sum(F.when(F.col("kind") == "all", F.col("n"))), F.lit(0)).cast("bigint").alias("n_posts"),
        F.lit(len(POST_COLUMNS)).cast("int").alias("n_columns"),
        F.count_if(F.col("kind") == "place").cast("bigint").alias("n_places"),
        F.count_if(F.col("kind") == "owner").cast("bigint").alias("n_owners"),
        F.coalesce(F.sum(F.when(F.col("kind") == "all", F.col("photos"))), F.lit(0)).cast("bigint").alias("n_photos"),
        F.coalesce(F.sum(F.when(F.col("kind") == "all", F.col("videos"))), F.lit(0)).cast("bigint").alias("n_videos"),
    )


def monthly_state(posts: DataFrame) -> DataFrame:
    dated = posts.where(F.col("date_taken").isNotNull()).select(
        F.year("date_taken").cast("int").alias("year"), F.month("date_taken").cast("int").alias("month"), "views"
    )
    return dated.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("n_posts"), F.sum("views").alias("views_sum"), F.count("views").alias("views_n")
    )


def monthly_report(state: DataFrame) -> DataFrame:
    return calendar_fill(state)


def tags_state(posts: DataFrame) -> DataFrame:
    return posts.groupBy("tags").agg(
        F.count(F.lit(1)).alias("n"), F.sum("views").alias("views_sum"), F.count("views").alias("views_n")
    )


def tags_report(state: DataFrame) -> DataFrame:
    return tag_stats_from_lists(state, None, "n_uses", 0)


def owners_state(posts: DataFrame) -> DataFrame:
    return (
        posts.where(F.col("owner").isNotNull())
        .groupBy("owner")
        .agg(
            F.count(F.lit(1)).alias("n_posts"),
            F.sum("views").alias("views_sum"),
            F.count("views").alias("views_n"),
            F.max("date_posted").alias("last_post"),
        )
    )


def owners_report(state: DataFrame, n: int | None = 20) -> DataFrame:
    activity = state.select(
        "owner",
        F.col("n_posts").cast("bigint").alias("n_posts"),
        F.try_divide(F.col("views_sum").cast("double"), F.col("views_n").cast("double")).alias("mean_views"),
        "last_post",
    )
    return label_recent(activity, n).orderBy("_pos").drop("_pos")


def places_state(posts: DataFrame) -> DataFrame:
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    lat = F.when(located, F.col("latitude"))
    lon = F.when(located, F.col("longitude"))
    return (
        posts.where(F.col("place_id").isNotNull())
        .groupBy("place_id")
        .agg(
            F.min(lat).alias("min_lat"),
            F.max(lat).alias("max_lat"),
            F.min(lon).alias("min_lon"),
            F.max(lon).alias("max_lon"),
        )
    )


def places_report(state: DataFrame) -> DataFrame:
    return state.select("place_id", "min_lat", "max_lat", "min_lon", "max_lon").orderBy("place_id")


@dataclass(frozen=True)
class Aggregate:
    state: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...]
    report: Callable[[DataFrame], DataFrame]


AGGREGATES = {
    "summary": Aggregate(summary_state, ("kind", "key"), summary_report),
    "monthly": Aggregate(monthly_state, ("year", "month"), monthly_report),
    "tags": Aggregate(tags_state, ("tags",), tags_report),
    "owners": Aggregate(owners_state, ("owner",), owners_report),
    "places": Aggregate(places_state, ("place_id",), places_report),
}


def run_aggregate(
    raw_stream: DataFrame,
    kind: str,
    root: str,
    as_of: str | datetime,
    available_now: bool = True,
):
    """Start the streaming aggregate ``kind`` with state and checkpoint under ``root``."""
    agg = AGGREGATES[kind]
    posts = clean_posts(raw_stream, as_of)
    return start_upserts(agg.state(posts), f"{root}/values", f"{root}/checkpoint", available_now=available_now)


def report(spark: SparkSession, kind: str, root: str) -> DataFrame:
    """The current report of aggregate ``kind`` from the newest state per key."""
    agg = AGGREGATES[kind]
    return agg.report(latest(spark, f"{root}/values", list(agg.keys)))
