"""Activity over time: years with posts and monthly posts and mean views.

Months follow the time a post was **taken**.  Every reported year has all
twelve months; an empty month shows 0 posts and 0.0 mean views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoposts.functions.columns import month_name


def available_years(posts: DataFrame) -> DataFrame:
    """Distinct years of time taken, ascending; undated posts are skipped."""
    years = posts.where(F.col("taken_year").isNotNull()).select(F.col("taken_year").cast("int").alias("year"))
    return years.distinct().orderBy("year")


def _month_stats(posts: DataFrame, keys: list) -> DataFrame:
    return posts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.sum("views").alias("views_sum"),
        F.count("views").alias("views_n"),
    )


def _finish(frame: DataFrame, keys: list[str]) -> DataFrame:
    return frame.select(
        *keys,
        month_name("month").alias("month_name"),
        F.coalesce(F.col("n_posts"), F.lit(0)).cast("bigint").alias("n_posts"),
        F.coalesce(
            F.try_divide(F.col("views_sum").cast("double"), F.col("views_n").cast("double")), F.lit(0.0)
        ).alias("mean_views"),
    )


def monthly_stats(posts: DataFrame, year: int) -> DataFrame:
    """Posts and mean views for each month of ``year``; always twelve rows.

    The year is a range on the time taken (and on ``taken_year`` when the
    table carries it), so a table partitioned by year reads one partition.
    """
    start = F.make_timestamp_ntz(F.lit(year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    end = F.make_timestamp_ntz(F.lit(year + 1), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    in_year = (F.col("date_taken") >= start) & (F.col("date_taken") < end)
    if "taken_year" in posts.columns:
        in_year = in_year & (F.col("taken_year") == year)
    stats = _month_stats(
        posts.where(in_year).select(F.month("date_taken").alias("month"), "views"), ["month"]
    )
    calendar = posts.sparkSession.range(1, 13).select(F.col("id").cast("int").alias("month"))
    joined = calendar.join(F.broadcast(stats), "month", "left")
    return _finish(joined, ["month"]).orderBy("month")


def monthly_stats_all_years(posts: DataFrame) -> DataFrame:
    """Twelve monthly rows for every year that has dated posts, in one aggregate."""
    dated = posts.where(F.col("date_taken").isNotNull()).select(
        F.year("date_taken").cast("int").alias("year"), F.month("date_taken").cast("int").alias("month"), "views"
    )
    stats = _month_stats(dated, ["year", "month"])
    return calendar_fill(stats)


def calendar_fill(stats: DataFrame) -> DataFrame:
    """Spread (year, month, n_posts, views_sum, views_n) partials over full twelve-month years."""
    values = F.struct("month", F.struct("n_posts", "views_sum", "views_n"))
    # At most twelve entries a year, so months without posts need no second look at them.
    years = stats.groupBy("year").agg(F.map_from_entries(F.collect_list(values)).alias("held"))
    months = years.select("year", "held", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    filled = months.select("year", "month", F.col("held")[F.col("month")].alias("found")).select("year", "month", "found.*")
    return _finish(filled, ["year", "month"]).orderBy("year", "month")
