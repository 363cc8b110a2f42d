"""Give posts without a place that of the nearest post that has one.

Points meet in cells of the globe that are as wide as the search radius, so
only a cell and those around it can hold a neighbour.  The search starts with
a small radius and goes on with a larger one for points that found nothing.
Points in crowded cities so compare with few others, and only remote ones
search wide cells.
"""

from __future__ import annotations

from math import degrees

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoposts.functions.geography import EARTH_KM, great_circle_km, located
from geoposts.operators.lookups import look_up
from geoposts.operators.ranking import materialize

# The search radii as parts of the largest.
RADII = (1 / 64, 1 / 8, 1)
POINT = ["latitude", "longitude"]


def has_place() -> Column:
    return F.coalesce(F.col("place_id") != "", F.lit(False))


def known_places(posts: DataFrame) -> DataFrame:
    """The place of each location: the one most of its posts have, then the smallest code."""
    counted = posts.where(located() & has_place()).groupBy(*POINT, "place_id").agg(F.count(F.lit(1)).alias("n"))
    return counted.groupBy(*POINT).agg(F.min_by("place_id", F.struct(-F.col("n"), "place_id")).alias("place_id"))


def _cells_around(band: Column, height: float) -> Column:
    """Cells of a band of latitude: so many that none is narrower than the band is high."""
    edge = F.least(F.lit(90.0), F.greatest(F.abs(band * height), F.abs((band + 1) * height)))
    return F.greatest(F.lit(1), F.floor(F.cos(F.radians(edge)) * (360 / height)))


def nearest_places(points: DataFrame, known: DataFrame, max_km: float) -> DataFrame:
    """The known location nearest to each distinct point, with ``place_id`` and ``distance_km``.

    Points with none within ``max_km`` are left out.  Distances are compared in
    whole millimetres; ties go to the smaller place.
    """
    found = None
    for radius in (part * max_km for part in RADII):
        near = materialize(_nearest_within(points, known, radius))
        points = points.join(near, POINT, "left_anti")
        found = near if found is None else found.unionByName(near)
    return found


def _nearest_within(points: DataFrame, known: DataFrame, radius: float) -> DataFrame:
    # A little more than the radius, since distances are rounded.
    height = degrees((radius + 2e-6) / EARTH_KM) * (1 + 1e-9)
    band = F.floor(F.col("latitude") / height)

    def cell(longitude: Column, cells: Column) -> Column:
        return F.floor((longitude + 180) / 360 * cells)

    around = _cells_around(F.col("band"), height)
    held = known.withColumn("band", band).select(
        "band",
        F.pmod(cell(F.col("longitude"), around), around).alias("cell"),
        F.col("latitude").alias("known_lat"),
        F.col("longitude").alias("known_lon"),
        "place_id",
    )
    bands = points.select(*POINT, F.explode(F.sequence(band - 1, band + 1)).alias("band"))
    # How far a circle of the radius reaches east and west; around a pole it reaches everywhere.
    ratio = F.sin(F.radians(F.lit(height))) / F.cos(F.radians("latitude"))
    reach = F.when(F.abs("latitude") + height < 90, F.degrees(F.asin(F.least(F.lit(1.0), ratio)))).otherwise(180.0)
    first, last = (cell(F.col("longitude") + side * reach, around) for side in (-1, 1))
    cells = F.sequence(first, F.least(last, first + around - 1))
    probes = bands.select(*POINT, "band", F.explode(F.transform(cells, lambda c: F.pmod(c, around))).alias("cell"))
    distance = great_circle_km(*(F.col(c) for c in (*POINT, "known_lat", "known_lon")))
    pairs = probes.join(held, ["band", "cell"]).select(*POINT, "place_id", distance.alias("km"))
    millimetres = F.round(F.col("km") * 1e6).cast("bigint")
    best = (
        pairs.select(*POINT, F.struct(millimetres.alias("mm"), "place_id", "km").alias("near"))
        .where(F.col("near.mm") <= round(radius * 1e6))
        .groupBy(*POINT)
        .agg(F.min("near").alias("near"))
    )
    return best.select(*POINT, F.col("near.place_id").alias("place_id"), F.col("near.km").alias("distance_km"))


def fill_missing_places(posts: DataFrame, max_km: float = 1.0) -> DataFrame:
    """All posts, with places filled in where located posts had none (null or empty).

    ``place_filled`` is true for the posts looked at, and ``distance_km`` is
    how far the place was found; without one within ``max_km``, both it and
    the place are null.
    """
    lacking = located() & ~has_place()
    points = materialize(posts.where(lacking).groupBy(*POINT).agg(F.count(F.lit(1)).alias("n_posts")))
    answers = points.join(nearest_places(points.select(*POINT), known_places(posts), max_km), POINT, "left")
    without = posts.where(lacking).drop("place_id")
    filled = look_up(without, materialize(answers), POINT, "n_posts", ["post_id", "last_update"])
    return (
        posts.where(~lacking)
        .withColumn("distance_km", F.lit(None).cast("double"))
        .withColumn("place_filled", F.lit(False))
        .unionByName(filled.withColumn("place_filled", F.lit(True)))
    )
