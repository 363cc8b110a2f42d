"""Photo spots: the areas around the busiest points of the map.

Every map tile with posts leads to the busiest tile next to it, and on from
there uphill to a tile busier than all around it: the centre of a spot.  The
data decide how many spots there are and how far each extends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoposts.functions.geography import located, map_tile
from geoposts.operators.lookups import look_up
from geoposts.operators.ranking import materialize
from geoposts.operators.tags import distinct_tags


def busiest_neighbours(tiles: DataFrame, zoom: int) -> DataFrame:
    """For each tile (``x, y, n_posts, n_owners``) the busiest of itself and those around it, ``to_x, to_y``.

    More owners make a tile busier, then more posts, then the smaller x and y.
    The map goes on across the 180° meridian.  Each tile tells its neighbours
    how busy it is, so one aggregate finds the answer without a join.
    """
    busy = F.struct("n_owners", "n_posts", (-F.col("x")).alias("x"), (-F.col("y")).alias("y"))
    steps = F.array(*[F.struct(F.lit(i).alias("x"), F.lit(j).alias("y")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    told = tiles.select("x", "y", "n_posts", busy.alias("busy"), F.explode(steps).alias("step")).select(
        F.pmod(F.col("x") + F.col("step.x"), F.lit(2**zoom)).alias("x"),
        (F.col("y") + F.col("step.y")).alias("y"),
        "busy",
        F.when((F.col("step.x") == 0) & (F.col("step.y") == 0), F.col("n_posts")).alias("n_posts"),
    )
    found = told.groupBy("x", "y").agg(F.max("busy").alias("to"), F.max("n_posts").alias("n_posts"))
    # Tiles without posts of their own only heard from others.
    return found.where("n_posts IS NOT NULL").select(
        "x", "y", "n_posts", (-F.col("to.x")).alias("to_x"), (-F.col("to.y")).alias("to_y")
    )


def follow_to_end(leads: DataFrame) -> DataFrame:
    """Replace where each tile leads by the end of its path.

    Each round doubles the steps taken, so their number is the logarithm of the longest path.
    """
    leads = materialize(leads)
    while True:
        ahead = leads.select(
            F.col("x").alias("to_x"), F.col("y").alias("to_y"), F.col("to_x").alias("far_x"), F.col("to_y").alias("far_y")
        )
        further = materialize(leads.join(ahead, ["to_x", "to_y"]))
        leads = further.select("x", "y", "n_posts", F.col("far_x").alias("to_x"), F.col("far_y").alias("to_y"))
        if further.where("to_x != far_x OR to_y != far_y").isEmpty():
            return leads


def photo_spots(posts: DataFrame, zoom: int = 16) -> DataFrame:
    """Every spot with its centre tile, extent, posts, owners, and the tag most of its owners used.

    Posts without location are left out.  Posts without owner count as posts
    but have no say in the tag.
    """
    x, y = map_tile(zoom)
    placed = posts.where(located()).select(x.alias("x"), y.alias("y"), "owner", distinct_tags().alias("tags"))
    by_owner = materialize(placed.groupBy("x", "y", "owner").agg(F.count("*").alias("n")))
    tiles = by_owner.groupBy("x", "y").agg(F.sum("n").alias("n_posts"), F.count("owner").alias("n_owners"))
    leads = follow_to_end(busiest_neighbours(tiles, zoom))

    centre = ["to_x", "to_y"]
    extent = leads.groupBy(*centre).agg(F.count("*").alias("n_tiles"))
    owners = look_up(by_owner, leads, ["x", "y"], "n_posts", ["owner"]).groupBy(*centre, "owner").agg(F.sum("n").alias("n"))
    counts = owners.groupBy(*centre).agg(F.sum("n").alias("n_posts"), F.count("owner").alias("n_owners"))

    used = placed.where("owner IS NOT NULL").select("x", "y", "owner", F.explode("tags").alias("tag")).distinct()
    used = look_up(used, leads, ["x", "y"], "n_posts", ["owner", "tag"]).select(*centre, "owner", "tag").distinct()
    tags = used.groupBy(*centre, "tag").agg((-F.count("*")).alias("order"))
    names = tags.groupBy(*centre).agg(F.min(F.struct("order", "tag")).alias("top"))
    spots = extent.join(counts, centre).join(names, centre, "left")
    return spots.select(
        F.col("to_x").alias("x"), F.col("to_y").alias("y"), "n_tiles", "n_posts", "n_owners", F.col("top.tag").alias("tag")
    )
