"""Places and itineraries: bounding boxes, corners, owners' latest stops and routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoposts.functions.columns import validate_size
from geoposts.operators.ranking import bounded_broadcast, first_rows, materialize, top_owners


def _located() -> F.Column:
    return F.col("latitude").isNotNull() & F.col("longitude").isNotNull()


def place_bounds(posts: DataFrame, n: int | None = 4) -> DataFrame:
    """Bounding box of the first n places in place id order (all places for ``None``).

    A null place is excluded; the empty place is a place.  Boxes span the
    rows with both coordinates; a place without any has null bounds.  One
    aggregate computes all four bounds, partially per task, so a hub place
    with millions of posts costs no more than a small one.
    """
    validate_size(n)
    lat = F.when(_located(), F.col("latitude"))
    lon = F.when(_located(), F.col("longitude"))
    boxes = (
        posts.where(F.col("place_id").isNotNull())
        .groupBy("place_id")
        .agg(
            F.min(lat).alias("min_lat"),
            F.max(lat).alias("max_lat"),
            F.min(lon).alias("min_lon"),
            F.max(lon).alias("max_lon"),
        )
    )
    return first_rows(boxes, [F.col("place_id")], n)


def place_polygons(bounds: DataFrame) -> DataFrame:
    """The four corners of each box, numbered 1-4: (max, max), (max, min), (min, min), (min, max).

    The ring is open, a one-point place gives four equal corners, and the
    antimeridian is ignored.
    """
    corners = F.array(
        F.struct(F.col("max_lat").alias("latitude"), F.col("max_lon").alias("longitude")),
        F.struct(F.col("max_lat").alias("latitude"), F.col("min_lon").alias("longitude")),
        F.struct(F.col("min_lat").alias("latitude"), F.col("min_lon").alias("longitude")),
        F.struct(F.col("min_lat").alias("latitude"), F.col("max_lon").alias("longitude")),
    )
    exploded = bounds.select("place_id", F.posexplode(corners).alias("pos", "corner_point"))
    return exploded.select(
        "place_id",
        (F.col("pos") + 1).cast("int").alias("corner"),
        F.col("corner_point.latitude").alias("latitude"),
        F.col("corner_point.longitude").alias("longitude"),
    )


ITINERARY_COLUMNS = ["owner_rank", "owner", "stop", "post_id", "date_taken", "views", "latitude", "longitude"]


def latest_stops(posts: DataFrame, n_stops: int = 10) -> DataFrame:
    """Each owner's latest distinct locations, numbered oldest first.

    One row per (owner, location) first: the visit with the latest time taken
    (null earliest), then the smallest post id; this is an aggregate, so a hot
    owner is pre-reduced in every task.  Then each owner's ``n_stops`` latest
    locations are kept with a per-owner top-k (Spark limits each task's rows
    per owner before the shuffle), and numbered in reverse so stop 1 is the
    oldest kept.
    """
    validate_size(n_stops, "n_stops")
    visits = posts.where(F.col("owner").isNotNull() & _located()).select(
        "owner",
        "latitude",
        "longitude",
        F.struct(
            F.col("date_taken"),
            (-F.col("post_id")).alias("neg_post_id"),
            F.col("views"),
            F.col("post_id"),
        ).alias("visit"),
    )
    distinct = visits.groupBy("owner", "latitude", "longitude").agg(F.max("visit").alias("visit"))
    flat = distinct.select(
        "owner",
        F.col("visit.post_id").alias("post_id"),
        F.col("visit.date_taken").alias("date_taken"),
        F.col("visit.views").alias("views"),
        "latitude",
        "longitude",
    )
    newest_first = Window.partitionBy("owner").orderBy(
        F.col("date_taken").desc_nulls_last(), F.col("post_id").asc_nulls_last()
    )
    kept = flat.withColumn("_recent", F.row_number().over(newest_first)).where(F.col("_recent") <= n_stops)
    return kept.withColumn(
        "stop", (F.count(F.lit(1)).over(Window.partitionBy("owner")) - F.col("_recent") + 1).cast("int")
    ).drop("_recent")


def owner_itineraries(posts: DataFrame, n_owners: int | None = 3, n_stops: int = 10) -> DataFrame:
    """Latest distinct stops of the top owners by total views (every owner for ``None``).

    The owner ranks are computed once (a reliable checkpoint).  With a bounded
    number of owners their names are broadcast and only their posts enter the
    stop computation; for every owner the stops are computed in one pass and
    joined to the owner ranks afterwards.
    """
    validate_size(n_owners, "n_owners")
    owners = materialize(top_owners(posts, n_owners).select("owner_rank", "owner"))
    if n_owners is not None:
        picked = posts.join(bounded_broadcast(owners.select("owner"), n_owners), "owner", "left_semi")
        stops = latest_stops(picked, n_stops)
        joined = stops.join(bounded_broadcast(owners, n_owners), "owner")
    else:
        joined = latest_stops(posts, n_stops).join(owners, "owner")
    return joined.select(*ITINERARY_COLUMNS)


def owner_routes(itineraries: DataFrame) -> DataFrame:
    """One ordered path per owner: (stop, latitude, longitude) in stop order.

    Each owner contributes at most ``n_stops`` rows, so the collected lists
    are bounded.
    """
    return itineraries.groupBy("owner_rank", "owner").agg(
        F.count(F.lit(1)).cast("int").alias("n_stops"),
        F.array_sort(F.collect_list(F.struct("stop", "latitude", "longitude"))).alias("route"),
    )


def place_popularity(posts: DataFrame) -> DataFrame:
    """Posts, owners and total views of every place, most viewed first."""
    from geoposts.operators.ranking import top_rows

    placed = posts.where(F.col("place_id").isNotNull())
    # One row for each owner of a place comes first, so a place with very many posts is no large group.
    owned = placed.groupBy("place_id", "owner").agg(F.count("*").alias("n"), F.sum("views").alias("views"))
    places = owned.groupBy("place_id").agg(
        F.sum("n").alias("n_posts"), F.count("owner").alias("n_owners"), F.sum("views").alias("total_views")
    )
    order = [F.col("total_views").desc_nulls_last(), F.asc("place_id")]
    return top_rows(places, order, "place_rank", None).select(
        "place_rank", "place_id", "n_posts", "n_owners", "total_views"
    )
