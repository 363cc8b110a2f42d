"""Headline counts, preview rows and post coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoposts.operators.ranking import first_rows
from geoposts.sources.schema import POST_COLUMNS


def load_order():
    """Post id order; among repeats of an id the latest update comes first."""
    return [F.col("post_id").asc_nulls_last(), F.col("last_update").desc_nulls_last()]


def _distinct_with_null(c: str, approx: bool, rsd: float):
    counted = F.approx_count_distinct(c, rsd) if approx else F.count_distinct(c)
    has_null = F.coalesce(F.max(F.col(c).isNull().cast("int")), F.lit(0))
    return (counted + has_null).cast("bigint")


def dataset_summary(posts: DataFrame, approx: bool = False, rsd: float = 0.01) -> DataFrame:
    """Posts, columns, places, owners, photos and videos, in one aggregate.

    Distinct places and owners count null (and the empty place) as a value.
    With ``approx`` they come from HyperLogLog++ sketches (``rsd`` relative
    standard deviation), which avoid the distinct shuffle on very large input.
    """
    n_columns = len([c for c in posts.columns if c in POST_COLUMNS])
    return posts.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_posts"),
        F.lit(n_columns).cast("int").alias("n_columns"),
        _distinct_with_null("place_id", approx, rsd).alias("n_places"),
        _distinct_with_null("owner", approx, rsd).alias("n_owners"),
        F.count_if(F.col("media") == "photo").cast("bigint").alias("n_photos"),
        F.count_if(F.col("media") == "video").cast("bigint").alias("n_videos"),
    )


def preview(posts: DataFrame, n: int = 20) -> DataFrame:
    """First n clean posts by post id (latest update first among repeats)."""
    return first_rows(posts, load_order(), n)


def post_locations(posts: DataFrame, n: int = 100) -> DataFrame:
    """Coordinates of the first n posts, repeats and null coordinates kept."""
    located = posts.select("post_id", "latitude", "longitude", "last_update")
    return first_rows(located, load_order(), n).select("post_id", "latitude", "longitude")
