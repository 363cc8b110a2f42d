"""How owners move: trips between long pauses, and moves from place to place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoposts.functions.geography import great_circle_km, located
from geoposts.operators.sequences import deal_in_order, with_neighbour, with_running_total


def owner_trips(posts: DataFrame, max_gap_hours: int = 72) -> DataFrame:
    """Split each owner's located posts into trips, numbered from the oldest.

    A trip ends where the next post was taken more than ``max_gap_hours``
    later.  Posts without an owner, a time taken or a location take no part.
    Repeated rows count in ``n_posts`` only.
    """
    order = ["date_taken", "post_id", "latitude", "longitude"]
    used = posts.where(F.col("owner").isNotNull() & F.col("date_taken").isNotNull() & located()).select("owner", *order)
    dealt = deal_in_order(used, "owner", order)
    after = with_neighbour(dealt, "owner", order, "before", order)
    pause = F.make_dt_interval(hours=F.lit(max_gap_hours))
    starts = F.col("before").isNull() | (F.col("date_taken") > F.col("before.date_taken") + pause)
    way = great_circle_km(F.col("before.latitude"), F.col("before.longitude"), F.col("latitude"), F.col("longitude"))
    steps = after.select("_part", "owner", *order, starts.alias("starts"), F.when(starts, 0.0).otherwise(way).alias("km"))
    numbered = with_running_total(steps, "owner", order, "trip", F.col("starts").cast("int"))
    return numbered.groupBy("owner", F.col("trip").cast("int").alias("trip")).agg(
        F.min("date_taken").alias("started"),
        F.max("date_taken").alias("ended"),
        F.count(F.lit(1)).alias("n_posts"),
        F.count_distinct("latitude", "longitude").alias("n_locations"),
        F.sum("km").alias("distance_km"),
    )


def place_flows(posts: DataFrame) -> DataFrame:
    """Direct moves of owners from each place to each other one, however long they took.

    Posts without an owner, a time taken or a place take no part.
    """
    order = ["date_taken", "post_id", "place_id"]
    used = posts.where("owner is not null and date_taken is not null and place_id <> ''").select("owner", *order)
    moves = with_neighbour(deal_in_order(used, "owner", order), "owner", order, "before", ["place_id"])
    pairs = moves.select("owner", F.col("before.place_id").alias("from_place"), F.col("place_id").alias("to_place"))
    # One row for each owner of a pair comes first, so a busy route is no large group.
    owned = pairs.where("from_place <> to_place").groupBy("from_place", "to_place", "owner").agg(F.count(F.lit(1)).alias("n"))
    return owned.groupBy("from_place", "to_place").agg(
        F.sum("n").alias("n_moves"), F.count(F.lit(1)).alias("n_owners")
    )
