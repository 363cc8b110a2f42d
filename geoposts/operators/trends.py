"""Tags that became popular: those used more in a month than in the year before it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoposts.functions.columns import validate_size
from geoposts.operators.tags import distinct_tags

MONTHS_BEFORE = 12


def _evidence(observed: Column, expected: Column) -> Column:
    return F.when(observed > 0, observed * F.ln(observed / expected)).otherwise(0.0)


def tag_trends(posts: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` tags that rise most in each month against the twelve months before.

    A tag rises when a larger share of the month's posts lists it than of the
    posts before.  ``score`` is the log-likelihood ratio of that difference, so
    a rare tag needs a steeper rise than a common one.  A post counts once per
    month and tag, however often it was crawled.  Posts without id or time
    taken are left out, as are months without any posts in the year before.
    """
    validate_size(n)
    month = F.year("date_taken") * 12 + F.month("date_taken") - 1
    dated = posts.where("post_id IS NOT NULL AND date_taken IS NOT NULL")
    dated = dated.select(month.alias("month"), "post_id", distinct_tags().alias("tags"))

    # One row per calendar month, so this table stays small.
    totals = dated.select("month", "post_id").distinct().groupBy("month").agg(F.count("*").alias("n_all"))
    later = F.explode(F.sequence(F.col("month") + 1, F.col("month") + MONTHS_BEFORE)).alias("month")
    totals_before = totals.select(later, "n_all").groupBy("month").agg(F.sum("n_all").alias("n_all_before"))
    totals = totals.join(F.broadcast(totals_before), "month")

    listed = dated.select("month", "post_id", F.explode("tags").alias("tag")).distinct()
    uses = listed.groupBy("tag", "month").agg(F.count("*").alias("n_posts"))
    # A tag has at most one row per month here.
    year_before = Window.partitionBy("tag").orderBy("month").rangeBetween(-MONTHS_BEFORE, -1)
    uses = uses.withColumn("n_before", F.coalesce(F.sum("n_posts").over(year_before), F.lit(0)))

    held = uses.join(F.broadcast(totals), "month")
    rising = held.where(F.col("n_posts") / F.col("n_all") > F.col("n_before") / F.col("n_all_before"))
    now, before, all_now, all_before = [
        F.col(c).cast("double") for c in ("n_posts", "n_before", "n_all", "n_all_before")
    ]
    everything = all_now + all_before
    listing, others = now + before, everything - now - before
    score = 2 * (
        _evidence(now, all_now * listing / everything)
        + _evidence(all_now - now, all_now * others / everything)
        + _evidence(before, all_before * listing / everything)
        + _evidence(all_before - before, all_before * others / everything)
    )
    best = Window.partitionBy("month").orderBy(F.desc("score"), "tag")
    ranked = rising.withColumn("score", F.round(score, 6)).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= n).select(
        F.floor(F.col("month") / 12).cast("int").alias("year"),
        (F.col("month") % 12 + 1).cast("int").alias("month"),
        "rank",
        "tag",
        "n_posts",
        "n_before",
        "score",
    )
