"""Posts per tile of the web map at every zoom level."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoposts.functions.geography import located, map_tile
from geoposts.operators.ranking import materialize

# Zoom levels that are added up from one stored level.
LEVELS_AT_ONCE = 4


def map_tiles(posts: DataFrame, max_zoom: int = 16) -> DataFrame:
    """Posts of each tile that has any, from zoom 0 to ``max_zoom``, and its most viewed post.

    Only the deepest level reads the posts.  The others add up tiles of deeper
    ones, a few levels at a time, so their work shrinks with the map.
    """
    x, y = map_tile(max_zoom)
    # Most views first (null last), then the smallest post id (null last).
    top = F.struct("views", (-F.col("post_id")).alias("order"))
    tiles = posts.where(located()).select(x.alias("x"), y.alias("y"), F.lit(1).alias("n_posts"), top.alias("top"))
    total = [F.sum("n_posts").alias("n_posts"), F.max("top").alias("top")]
    level = materialize(tiles.groupBy("x", "y").agg(*total).withColumn("zoom", F.lit(max_zoom)))
    levels, zoom = [level], max_zoom
    while zoom:
        above = F.explode(F.sequence(F.lit(1), F.lit(min(LEVELS_AT_ONCE, zoom)))).alias("up")
        parents = level.select("x", "y", "n_posts", "top", above).select(
            (F.lit(zoom) - F.col("up")).alias("zoom"),
            *[F.expr(f"shiftright({c}, up)").alias(c) for c in ("x", "y")],
            "n_posts",
            "top",
        )
        zoom -= min(LEVELS_AT_ONCE, zoom)
        summed = materialize(parents.groupBy("zoom", "x", "y").agg(*total))
        levels.append(summed)
        level = summed.where(F.col("zoom") == zoom)
    found = levels[0]
    for more in levels[1:]:
        found = found.unionByName(more)
    return found.select("zoom", "x", "y", "n_posts", (-F.col("top.order")).alias("top_post_id"))
