"""Owner activity: most recently posting owners and their favourite whole tag list.

"Most active" means the latest time **posted**, not the most posts.  Owners
are identified by user name alone; null owners are left out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoposts.operators.ranking import bounded_broadcast, materialize, top_rows


def recent_order():
    return [F.col("last_post").desc_nulls_last(), F.col("owner").asc()]


RECENT_COLUMNS = ["owner_label", "owner", "n_posts", "mean_views", "last_post"]


def owner_activity(posts: DataFrame) -> DataFrame:
    """Per owner: posts (repeats counted), mean views and latest time posted."""
    return (
        posts.where(F.col("owner").isNotNull())
        .groupBy("owner")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_posts"),
            F.avg("views").alias("mean_views"),
            F.max("date_posted").alias("last_post"),
        )
    )


def label_recent(activity: DataFrame, n: int | None = 20) -> DataFrame:
    """The first n owners by latest post, labelled U1, U2, ... in that order."""
    ranked = top_rows(activity, recent_order(), "_pos", n)
    label = F.concat(F.lit("U"), F.col("_pos").cast("string")).alias("owner_label")
    return ranked.select(label, *RECENT_COLUMNS[1:], "_pos")


def recent_owners(posts: DataFrame, n: int | None = 20) -> DataFrame:
    """The n owners who posted most recently; ``None`` lists every owner."""
    return label_recent(owner_activity(posts), n).orderBy("_pos").drop("_pos")


def owner_top_tagset(posts: DataFrame, owners: Sequence[str] | DataFrame | None = None) -> DataFrame:
    """Each owner's most used whole tag list, with its number of uses.

    Lists are compared whole: order, case and repeats kept; the empty list is a
    list.  Ties go to the smaller list in element order (a proper prefix
    first, a null element first).  Both steps are aggregates, so a hot owner
    or a popular list is reduced inside each task before any shuffle.
    """
    selected = posts.where(F.col("owner").isNotNull())
    if owners is not None:
        if isinstance(owners, DataFrame):
            names = owners.select("owner")
            selected = selected.join(names, "owner", "left_semi")
        else:
            names = posts.sparkSession.createDataFrame([(o,) for o in owners], "owner string")
            selected = selected.join(bounded_broadcast(names, len(owners)), "owner", "left_semi")
    lists = selected.groupBy("owner", "tags").agg(F.count(F.lit(1)).alias("n_uses"))
    best = lists.groupBy("owner").agg(F.min(F.struct((-F.col("n_uses")).alias("neg_uses"), F.col("tags"))).alias("b"))
    return best.select("owner", F.col("b.tags").alias("tags"), (-F.col("b.neg_uses")).cast("bigint").alias("n_uses"))


def owner_report(posts: DataFrame, n: int | None = 20) -> DataFrame:
    """The most recently posting owners with their favourite whole tag list, latest first."""
    recent = materialize(label_recent(owner_activity(posts), n))
    picked = bounded_broadcast(recent.select("owner"), n)
    tagsets = owner_top_tagset(posts, picked)
    joined = recent.join(tagsets, "owner")
    return joined.orderBy("_pos").select(*RECENT_COLUMNS, "tags", "n_uses")


def owner_place_reach(posts: DataFrame) -> DataFrame:
    """How many places and locations each owner has posted from, widest reach first."""
    location = F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(), F.struct("latitude", "longitude"))
    visits = posts.where(F.col("owner").isNotNull())
    # Distinct visits are reduced within the tasks, so an owner with very many posts is no large group.
    places = visits.where(F.col("place_id").isNotNull()).select("owner", "place_id").distinct()
    spots = visits.select("owner", location.alias("spot")).where("spot is not null").distinct()
    reach = (
        visits.select("owner")
        .distinct()
        .join(places.groupBy("owner").agg(F.count("*").alias("n_places")), "owner", "left")
        .join(spots.groupBy("owner").agg(F.count("*").alias("n_locations")), "owner", "left")
        .na.fill(0)
    )
    order = [F.desc("n_places"), F.desc("n_locations"), F.asc("owner")]
    return top_rows(reach, order, "owner_rank", None).select("owner_rank", "owner", "n_places", "n_locations")


def monthly_owner_activity(posts: DataFrame) -> DataFrame:
    """Owners who posted in each month, and those of them who had never posted before.

    All twelve months of every year with a dated post appear.
    """
    dated = posts.where(F.col("owner").isNotNull() & F.col("date_posted").isNotNull())
    month = F.trunc("date_posted", "month").alias("month_start")
    active = dated.select("owner", month).distinct()
    first = active.groupBy("owner").agg(F.min("month_start").alias("month_start"))
    counts = active.groupBy("month_start").agg(F.count("*").alias("n_owners"))
    new = first.groupBy("month_start").agg(F.count("*").alias("n_new_owners"))
    years = counts.select(F.year("month_start").alias("year")).distinct()
    calendar = years.select("year", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    calendar = calendar.withColumn("month_start", F.make_date("year", "month", F.lit(1)))
    return (
        calendar.join(counts, "month_start", "left")
        .join(new, "month_start", "left")
        .na.fill(0, ["n_owners", "n_new_owners"])
        .select("year", "month", "n_owners", "n_new_owners")
        .orderBy("year", "month")
    )
