"""Tell posts by locals from posts by visitors, and count both for every place.

An owner is local where their posts nearby span a month or more.  Comparing
all locations of a busy owner with each other would take too long, so cells are
compared instead, from large to small.  Most are decided as a whole; only pairs
of cells at the edge of the search distance are split further.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoposts.functions.geography import great_circle_km, located
from geoposts.operators.lookups import look_up
from geoposts.operators.ranking import materialize

POINT = ["latitude", "longitude"]
# Cell sizes in degrees, from 45 down to some 20 m; after the last, single locations are compared.
CELL_DEGREES = [360 / 8**step for step in range(1, 8)]


def _cell(size: float | None) -> Column:
    """Number of the cell that holds a location; without a size the location itself."""
    return F.struct(*[(F.floor(F.col(c) / size).cast("double") if size else F.col(c)).alias(c) for c in POINT])


def _cells(locations: DataFrame, above: Column, size: float | None) -> DataFrame:
    """Cells with a middle, the ``radius`` that holds all their locations, and the time these span."""
    middle_latitude = F.greatest(F.lit(-90.0), F.least(F.lit(90.0), (F.col("cell.latitude") + 0.5) * (size or 0)))
    middle_longitude = (F.col("cell.longitude") + 0.5) * (size or 0)
    placed = locations.select("*", above.alias("above"), _cell(size).alias("cell"))
    if size is None:
        return placed.select("owner", "above", "cell", *POINT, F.lit(0.0).alias("radius"), "first", "last")
    away = great_circle_km(F.col("latitude"), F.col("longitude"), middle_latitude, middle_longitude)
    cells = placed.groupBy("owner", "above", "cell").agg(
        F.max(away).alias("radius"), F.min("first").alias("first"), F.max("last").alias("last")
    )
    return cells.withColumns({"latitude": middle_latitude, "longitude": middle_longitude})


def home_locations(locations: DataFrame, max_km: float = 50.0, min_days: int = 30) -> DataFrame:
    """Locations with posts of their owner within ``max_km`` that span ``min_days`` or more.

    ``locations`` has one row for each owner and location, with the ``first``
    and ``last`` time taken there.  Distances are rounded to whole metres.
    """
    long_enough = F.make_dt_interval(days=F.lit(min_days))
    above = F.struct(*[F.lit(0.0).alias(c) for c in POINT])
    # Pairs of cells to split, with the time known to be spanned around the first one.
    never = F.lit(None).cast("timestamp_ntz")
    pending = locations.select("owner").distinct().select(
        "owner", above.alias("above"), above.alias("b_above"), never.alias("from"), never.alias("to")
    )
    found = []
    for size in (*CELL_DEGREES, None):
        cells = _cells(locations, above, size)
        others = cells.select("owner", *[F.col(c).alias(f"b_{c}") for c in cells.columns if c != "owner"])
        pairs = pending.join(cells, ["owner", "above"]).join(others, ["owner", "b_above"])
        apart = great_circle_km(*[F.col(c) for c in ("latitude", "longitude", "b_latitude", "b_longitude")])
        extent = F.col("radius") + F.col("b_radius")
        # All locations of both are near each other, or some may be; a metre more allows for rounding.
        whole = F.round(apart + extent, 3) <= max_km
        partly = (apart - extent <= max_km + 0.001) if size else F.lit(False)
        near = materialize(pairs.select("*", whole.alias("whole")).where(whole | partly))
        surely = [F.when(F.col("whole"), F.col(c)) for c in ("b_first", "b_last")]
        spans = near.groupBy("owner", "cell").agg(
            F.min(F.least("from", surely[0])).alias("from"),
            F.max(F.greatest("to", surely[1])).alias("to"),
            F.min(F.least("from", "b_first")).alias("earliest"),
            F.max(F.greatest("to", "b_last")).alias("latest"),
        )
        is_home = F.coalesce(F.col("to") - F.col("from") >= long_enough, F.lit(False))
        spans = materialize(spans.withColumn("home", is_home).where(F.col("latest") - F.col("earliest") >= long_enough))
        found.append(spans.where("home").select("owner", F.lit(len(found)).alias("level"), "cell"))
        # Cells that cannot widen the span need no closer look.
        undecided = near.where("NOT whole").drop("from", "to").join(spans.where("NOT home"), ["owner", "cell"])
        pending = undecided.where("from IS NULL OR b_first < from OR b_last > to").select(
            "owner", F.col("cell").alias("above"), F.col("b_cell").alias("b_above"), "from", "to"
        )
        above = _cell(size)
        if pending.isEmpty():
            break
    levels = [F.struct(F.lit(i).alias("level"), _cell(size).alias("cell")) for i, size in enumerate((*CELL_DEGREES, None))]
    placed = locations.select("owner", *POINT, F.inline(F.array(*levels[: len(found)])))
    homes = reduce(DataFrame.unionByName, found)
    return placed.join(homes, ["owner", "level", "cell"], "left_semi").select("owner", *POINT)


def locals_and_visitors(posts: DataFrame, max_km: float = 50.0, min_days: int = 30) -> DataFrame:
    """Posts and owners of every place, by locals and by visitors.

    A post is a visit if its owner is local elsewhere but not there.  Owners
    who are local nowhere count in ``n_posts`` only.  Posts without owner, time
    taken or location are left out.
    """
    used = posts.where(located() & F.col("owner").isNotNull() & F.col("date_taken").isNotNull())
    span = [F.min("date_taken").alias("first"), F.max("date_taken").alias("last")]
    taken = materialize(used.groupBy("owner", *POINT, "place_id").agg(F.count("*").alias("n"), *span))
    locations = taken.groupBy("owner", *POINT).agg(F.min("first").alias("first"), F.max("last").alias("last"))
    homes = materialize(home_locations(materialize(locations), max_km, min_days).withColumn("local", F.lit(True)))
    residents = homes.groupBy("owner").agg(F.count("*").alias("n_homes"), F.first("local").alias("resident"))
    marked = taken.where("place_id IS NOT NULL").join(homes, ["owner", *POINT], "left")
    marked = look_up(marked, residents, ["owner"], "n_homes", POINT)
    local = F.when(F.col("local"), F.col("n")).otherwise(0)
    visit = F.when(F.col("resident") & F.col("local").isNull(), F.col("n")).otherwise(0)
    by_owner = marked.groupBy("place_id", "owner").agg(
        F.sum("n").alias("n"), F.sum(local).alias("n_local"), F.sum(visit).alias("n_visit")
    )
    return by_owner.groupBy("place_id").agg(
        F.sum("n").alias("n_posts"),
        F.sum("n_local").alias("n_local_posts"),
        F.sum("n_visit").alias("n_visits"),
        F.count_if(F.col("n_local") > 0).alias("n_locals"),
        F.count_if(F.col("n_visit") > 0).alias("n_visitors"),
    )
