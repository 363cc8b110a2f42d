"""Map markers: the table behind each map, one schema for every kind.

Every marker row has ``latitude, longitude, label, color, caption``.  Owner
names in captions keep only Unicode letters and digits; a missing value in a
caption reads 'None'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoposts.functions.columns import letters_and_digits, palette_color, shown

MARKER_COLUMNS = ["latitude", "longitude", "label", "color", "caption"]
MARKER_KINDS = ("location", "corner", "post", "stop", "centroid", "heat")


def _markers(df: DataFrame, label, color, caption) -> DataFrame:
    return df.select(
        F.col("latitude"),
        F.col("longitude"),
        label.cast("string").alias("label"),
        color.cast("string").alias("color"),
        caption.cast("string").alias("caption"),
    )


def map_markers(result: DataFrame, kind: str) -> DataFrame:
    """Marker rows for a result of one kind.

    ``location``: post coordinates, red, unlabelled.  ``corner``: place box
    corners, red.  ``post``: top posts labelled 'Photo #r' (red) or 'Video #r'
    (blue).  ``stop``: itinerary stops numbered and coloured by owner rank.
    ``centroid``: cluster centres 'C<i>' in cyan with their sizes.
    ``heat``: flagged heat points labelled by cluster and coloured by it.
    """
    if kind in ("location", "corner"):
        return _markers(result, F.lit(None), F.lit("red"), F.lit(None))
    if kind == "post":
        is_photo = F.col("media") == "photo"
        label = F.concat(F.when(is_photo, F.lit("Photo #")).otherwise(F.lit("Video #")), F.col("rank").cast("string"))
        color = F.when(is_photo, F.lit("red")).otherwise(F.lit("blue"))
        caption = F.concat(
            F.when(is_photo, F.lit("photo")).otherwise(F.lit("video")),
            F.lit(" by "),
            shown(letters_and_digits("owner")),
            F.lit(" views: "),
            shown("views"),
        )
        return _markers(result, label, color, caption)
    if kind == "stop":
        caption = F.concat(
            F.lit("Post by "),
            shown(letters_and_digits("owner")),
            F.lit(" "),
            shown(F.substring(F.col("date_taken").cast("string"), 1, 19)),
            F.lit(" views: "),
            shown("views"),
        )
        return _markers(result, F.col("stop").cast("string"), palette_color(F.col("owner_rank") - 1), caption)
    if kind == "centroid":
        centres = result.select(
            F.col("center_lat").alias("latitude"), F.col("center_lon").alias("longitude"), "cluster", "n_locations"
        )
        caption = F.concat(
            F.lit("Centroid of cluster "),
            F.col("cluster").cast("string"),
            F.lit(" with "),
            F.col("n_locations").cast("string"),
            F.lit(" elements inside"),
        )
        return _markers(centres, F.concat(F.lit("C"), F.col("cluster").cast("string")), F.lit("cyan"), caption)
    if kind == "heat":
        flagged = result.where(F.col("is_marker"))
        return _markers(flagged, F.col("cluster").cast("string"), palette_color("cluster"), shown("views"))
    raise ValueError(f"kind must be one of {MARKER_KINDS}, got {kind!r}")
