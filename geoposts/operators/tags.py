"""Tag popularity: uses and mean views per tag, and frequent tags from a sketch.

Tags are compared exactly as written: order, case, white space and repeats
are kept, and a tag twice in one list counts twice.  Posts are grouped by
their whole tag list first; each list then contributes one entry per element
to the tag it holds.  A tag's ``mean_views`` is the plain mean of its lists'
mean views, and ``mean_views_per_post`` weights those means by list size, so
[a]:10, [a]:20, [a,b]:90 give ``a`` 52.5 and 40.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoposts.functions.columns import validate_size
from geoposts.operators.lookups import look_up
from geoposts.operators.ranking import first_rows, materialize

TAG_ORDERS = ("n_uses", "mean_views")


def tag_list_stats(posts: DataFrame) -> DataFrame:
    """Per whole tag list: rows ``n``, views sum and count of non-null views."""
    return posts.groupBy("tags").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("views").alias("views_sum"),
        F.count("views").alias("views_n"),
    )


def tag_stats_from_lists(
    lists: DataFrame, n: int | None = 20, order_by: str = "n_uses", more_than: int = 0
) -> DataFrame:
    """Tag statistics from per-list partial aggregates (see ``tag_list_stats``)."""
    validate_size(n)
    if order_by not in TAG_ORDERS:
        raise ValueError(f"order_by must be one of {TAG_ORDERS}, got {order_by!r}")
    per_list = lists.select(
        "tags",
        "n",
        F.try_divide(F.col("views_sum").cast("double"), F.col("views_n").cast("double")).alias("m"),
    )
    entries = per_list.select(F.explode("tags").alias("tag"), "n", "m").where(F.col("tag").isNotNull())
    stats = entries.groupBy("tag").agg(
        F.sum("n").cast("bigint").alias("n_uses"),
        F.avg("m").alias("mean_views"),
        F.try_divide(F.sum(F.col("n") * F.col("m")), F.sum(F.when(F.col("m").isNotNull(), F.col("n")))).alias(
            "mean_views_per_post"
        ),
    )
    kept = stats.where(F.col("n_uses") > more_than)
    if n is None:
        return kept
    # Means are rounded for ordering only, so summation order cannot swap near-equal tags.
    key = F.round(F.col(order_by), 9) if order_by == "mean_views" else F.col(order_by)
    return first_rows(kept, [key.desc_nulls_last(), F.col("tag").asc()], n)


def tag_stats(posts: DataFrame, n: int | None = 20, order_by: str = "n_uses", more_than: int = 0) -> DataFrame:
    """Uses and mean views per tag; the top n by ``order_by``, keeping ``n_uses > more_than``.

    Two aggregates: by whole tag list (partial aggregation absorbs popular
    lists and the empty list), then by tag over the exploded lists.
    """
    return tag_stats_from_lists(tag_list_stats(posts), n, order_by, more_than)


def approx_tag_uses(posts: DataFrame, support: float = 0.001, error: float = 0.0005) -> DataFrame:
    """Frequent tags with estimated uses, from one sketch of all occurrences.

    Every tag with at least ``support`` of all occurrences appears, none below
    ``support - error`` of them, and an estimate is off by less than ``error``
    of them.  The sketch holds a fixed number of tags, however many there are.
    """
    if not 0 < error < support < 1:
        raise ValueError("need 0 < error < support < 1")
    occurrences = posts.select(F.explode("tags").alias("tag")).where(F.col("tag").isNotNull())
    tracked = ceil(10 / error)
    listed = min(tracked, ceil(1 / (support - error)))
    sketch = occurrences.agg(F.expr(f"approx_top_k(tag, {listed}, {tracked})").alias("top"), F.count("*").alias("total"))
    found = sketch.select("total", F.explode("top").alias("top"))
    frequent = found.where(F.col("top.count") >= F.lit(support - error) * F.col("total"))
    return frequent.select(F.col("top.item").alias("tag"), F.col("top.count").cast("bigint").alias("n_uses_est"))


def distinct_tags() -> Column:
    """The different tags of a post's list in order, without nulls."""
    return F.array_sort(F.array_distinct(F.filter(F.coalesce("tags", F.array()), lambda tag: tag.isNotNull())))


def tag_pairs(posts: DataFrame) -> DataFrame:
    """Posts that carry both tags of each pair found together, and how far that exceeds chance (``lift``).

    Posts with the same set of tags are counted first, since owners reuse whole
    lists.  Pairs are then made one after the other from each set, and summed in
    each task before they move, so neither a long list nor a common tag fills
    the memory of a task.
    """
    sets = materialize(posts.groupBy(distinct_tags().alias("tags")).agg(F.count(F.lit(1)).alias("n")))
    total = sets.agg(F.sum("n")).first()[0] or 0
    uses = materialize(sets.select(F.explode("tags").alias("tag"), "n").groupBy("tag").agg(F.sum("n").alias("uses")))
    firsts = sets.where(F.size("tags") > 1).select("tags", "n", F.posexplode("tags").alias("at", "tag_a"))
    others = F.slice("tags", F.col("at") + 2, F.size("tags") - F.col("at") - 1)
    pairs = firsts.select("tag_a", F.explode(others).alias("tag_b"), "n")
    pairs = pairs.groupBy("tag_a", "tag_b").agg(F.sum("n").alias("n_posts"))
    for tag, other in (("tag_a", "tag_b"), ("tag_b", "tag_a")):
        counts = uses.select(F.col("tag").alias(tag), F.col("uses").alias(f"n_{tag}"), "uses")
        pairs = look_up(pairs, counts, [tag], "uses", [other])
    by_chance = F.col("n_tag_a").cast("double") * F.col("n_tag_b")
    return pairs.select("tag_a", "tag_b", "n_posts", (F.col("n_posts") * F.lit(float(total)) / by_chance).alias("lift"))
