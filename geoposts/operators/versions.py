"""Versions of a post: choose the current one.

The dump holds exact repeats and re-crawls of a post; delivered feed files
add revisions, sometimes out of order and sometimes twice.  The current
version of a post is the top-ranked one:

1. later ``last_update`` first (null last),
2. later delivery (rows of the dump count as delivered before any feed line),
3. later file name, then later line number,
4. more views.

Choosing it is a ``max_by`` aggregate per post id: it is associative,
commutative and idempotent, so files may be applied in any order or twice
with the same result, and Spark pre-aggregates inside each task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoposts.functions.columns import DEFAULT_DATE_FORMATS, parse_timestamp, to_long
from geoposts.operators.cleaning import clean_posts, flatten_records, impossible, parse_dates
from geoposts.operators.sequences import deal_in_order, with_neighbour, with_running_total
from geoposts.sources.schema import CLEANED_FIELDS, POST_COLUMNS, RAW_COLUMNS


def current_posts(posts: DataFrame) -> DataFrame:
    """One row per post id from clean rows: latest update (null last), then most views."""
    chosen = (
        posts.where(F.col("post_id").isNotNull())
        .groupBy("post_id")
        .agg(F.max_by(F.struct(*[F.col(c) for c in POST_COLUMNS]), F.struct("last_update", "views")).alias("v"))
    )
    return chosen.select(*[F.col(f"v.{c}").alias(c) for c in POST_COLUMNS])


def version_rank(formats: Sequence[str] = DEFAULT_DATE_FORMATS) -> Column:
    """Ordering key of a raw version with delivery coordinates; larger is newer."""
    return F.struct(
        parse_timestamp("lastUpdate", formats).alias("last_update"),
        F.col("delivered_at"),
        F.col("file_name"),
        F.col("line_no"),
        to_long("views").alias("views"),
    )


def as_versions(records: DataFrame) -> DataFrame:
    """Dump rows as versions: null delivery coordinates rank before every feed line."""
    return records.select(
        F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.lit(None).cast("timestamp_ntz").alias("delivered_at"),
        *RAW_COLUMNS,
    )


def key_versions(versions: DataFrame, formats: Sequence[str] = DEFAULT_DATE_FORMATS) -> DataFrame:
    """Raw versions with delivery coordinates as (post_id, rk, v) rows.

    ``rk`` is the ranking key, with the delivery coordinates, and ``v`` the raw
    fields that cleaning reads; the others would only be moved along.  Rows
    whose id is not an integer are dropped.
    """
    return versions.select(
        F.col("id").try_cast("bigint").alias("post_id"),
        version_rank(formats).alias("rk"),
        F.struct(*CLEANED_FIELDS).alias("v"),
    ).where(F.col("post_id").isNotNull())


def top_versions(versions: DataFrame, formats: Sequence[str] = DEFAULT_DATE_FORMATS) -> DataFrame:
    """The top-ranked raw version of every post id, as (post_id, rk, v).

    The result can be merged again with newer versions by
    ``merge_top_versions``, which is what makes incremental upserts exact.
    """
    return merge_top_versions(key_versions(versions, formats))


def merge_top_versions(keyed: DataFrame) -> DataFrame:
    """Merge (post_id, rk, v) rows, keeping the top-ranked version per post id."""
    best = keyed.groupBy("post_id").agg(F.max(F.struct(F.col("rk"), F.col("v"))).alias("b"))
    return best.select("post_id", F.col("b.rk").alias("rk"), F.col("b.v").alias("v"))


def clean_top_versions(
    top: DataFrame, as_of: str | datetime, formats: Sequence[str] = DEFAULT_DATE_FORMATS
) -> DataFrame:
    """Clean the chosen versions; a post whose top version fails cleaning is absent."""
    raw = top.select("v.*")
    return clean_posts(raw, as_of, formats)


def post_history(
    versions: DataFrame, as_of: str | datetime, formats: Sequence[str] = DEFAULT_DATE_FORMATS
) -> DataFrame:
    """Every version of each post with the time it was current, cleaned.

    A version is current from its ``last_update`` until that of the next one.
    Of versions with the same ``last_update``, only the top-ranked one counts.
    Versions that cleaning drops give no row, but still end the one before.
    ``views_gained`` compares a row with the post's row before it.  Neither the
    order nor repeats of deliveries change the result.
    """
    keyed = key_versions(versions, formats)
    best = keyed.groupBy("post_id", F.col("rk.last_update").alias("updated")).agg(
        F.max(F.struct(F.col("rk"), F.col("v"))).alias("best")
    )
    # Versions are cleaned before they are dealt, so that only the history's own columns move.
    dated = parse_dates(flatten_records(best.select("updated", "best.v.*"), ["updated", "geoData"]), formats)
    columns = ["views", "place_id", "latitude", "longitude", "tags", "description"]
    valid = F.col("geoData").isNotNull() & ~impossible(as_of)
    rows = dated.select("post_id", F.col("updated").alias("valid_from"), valid.alias("valid"), *columns)
    dealt = deal_in_order(rows, "post_id", ["valid_from"])
    ended = with_neighbour(dealt, "post_id", ["valid_from"], "next", ["valid_from"], following=True)
    kept = ended.where("valid").withColumn("valid_to", F.col("next.valid_from")).drop("next", "valid")
    numbered = with_running_total(kept, "post_id", ["valid_from"], "version", F.lit(1))
    compared = with_neighbour(numbered, "post_id", ["valid_from"], "before", ["views"])
    return compared.select(
        "post_id",
        F.col("version").cast("int").alias("version"),
        "valid_from",
        "valid_to",
        "views",
        (F.col("views") - F.col("before.views")).alias("views_gained"),
        *columns[1:],
    )
