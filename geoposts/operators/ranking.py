"""Ranking: global top-k, per-group top-k and ranks over a whole table.

A bounded report (top n) is an ``orderBy(...).limit(n)``, which Spark runs as
a per-partition top-k merged in one place (``TakeOrderedAndProject``); the row
numbers are then given to at most n rows.  A rank over every row
(``n=None``) must not funnel the table through one task, so ``global_rank``
range-partitions by the order, numbers rows inside each partition, and adds
the number of rows in all earlier partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoposts.functions.columns import validate_size

# A side known to hold at most this many rows may be broadcast to every task.
BROADCAST_ROW_LIMIT = 1_000_000
# Rows that one task may merge for a report.
TOP_ROWS = 1_000_000
# Spark limits the rows of a group in each task only up to this number.
GROUP_ROWS = 1000


def bounded_broadcast(df: DataFrame, max_rows: int | None) -> DataFrame:
    """Broadcast ``df`` only when its row count is bounded by a known small limit."""
    if max_rows is not None and max_rows <= BROADCAST_ROW_LIMIT:
        return F.broadcast(df)
    return df


def materialize(df: DataFrame) -> DataFrame:
    """Compute a small result once with a reliable checkpoint, for use by several plans.

    The checkpoint is written to the shared checkpoint folder, survives lost
    executors and cuts the lineage, so a top-n list that feeds both a semi
    join and a final join does not aggregate all posts twice.
    """
    from geoposts.plans.storage import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str, rank_type: str = "int") -> DataFrame:
    """Number all rows 1, 2, ... in ``order`` without a single-partition window.

    The order should be total (end with a unique key) for reproducible ranks.
    Partition contents are fixed by a reliable checkpoint before the
    per-partition counts are taken, so both passes see the same layout and a
    lost executor cannot shift the numbering.
    """
    from geoposts.plans.storage import checkpoint_root

    checkpoint_root(df.sparkSession)
    laid_out = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns({"_part": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()})
        .checkpoint(eager=True)
    )
    counts = laid_out.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    ranked = laid_out.join(F.broadcast(offsets), "_part").withColumn(
        rank_col,
        (F.col("_offset") + F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), 33) + 1).cast(rank_type),
    )
    return ranked.drop("_part", "_mid", "_offset")


def top_rows(df: DataFrame, order: Sequence[Column], rank_col: str, n: int | None) -> DataFrame:
    """The first ``n`` rows of ``df`` in ``order`` numbered 1..n; all rows when ``n`` is None.

    With n given this is a top-k: each task keeps its best n, one task merges
    them.  Without it every row is ranked across the cluster.
    """
    validate_size(n)
    if n is None:
        return global_rank(df, order, rank_col)
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def first_rows(df: DataFrame, order: Sequence[Column], n: int | None) -> DataFrame:
    """The first ``n`` rows of ``df`` in ``order`` (all for None), without numbering them.

    Up to ``TOP_ROWS`` they are merged in one task; more are found by a rank over all rows.
    """
    validate_size(n)
    if n is None:
        return df.orderBy(*order)
    if n > TOP_ROWS:
        ranked = global_rank(df, order, "_rank", "bigint")
        return ranked.where(F.col("_rank") <= n).drop("_rank").orderBy(*order)
    return df.orderBy(*order).limit(n)


def post_order() -> list[Column]:
    """Most viewed first (null views last), then post id, then latest update."""
    return [F.col("views").desc_nulls_last(), F.col("post_id").asc_nulls_last(), F.col("last_update").desc_nulls_last()]


TOP_POST_COLUMNS = ["media", "rank", "post_id", "owner", "views", "latitude", "longitude"]
MEDIA_MODES = ("each", "any", "photo", "video")


def top_posts(posts: DataFrame, n: int | None = 10, media: str = "each") -> DataFrame:
    """Most viewed posts: ``each`` ranks photos and videos separately, ``any`` together.

    Rows rank by views (null last), then post id, then latest update.
    ``each`` reads the posts once: every task keeps its best n of each type.
    Above ``GROUP_ROWS`` it takes a plan for each type, so that none of them
    is sorted in one task.
    """
    validate_size(n)
    if media not in MEDIA_MODES:
        raise ValueError(f"media must be one of {MEDIA_MODES}, got {media!r}")
    cols = ["media", "post_id", "owner", "views", "latitude", "longitude", "last_update"]
    base = posts.select(*cols)
    if media == "any":
        ranked = top_rows(base.where(F.col("media").isin("photo", "video")), post_order(), "rank", n)
        return ranked.select(*TOP_POST_COLUMNS)
    if media == "each" and n is not None and n <= GROUP_ROWS:
        order = Window.partitionBy("media").orderBy(*post_order())
        ranked = base.where(F.col("media").isin("photo", "video")).withColumn("rank", F.row_number().over(order))
        return ranked.where(F.col("rank") <= n).orderBy("media", "rank").select(*TOP_POST_COLUMNS)
    kinds = ("photo", "video") if media == "each" else (media,)
    parts = [top_rows(base.where(F.col("media") == kind), post_order(), "rank", n) for kind in kinds]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(*TOP_POST_COLUMNS)


def owner_totals(posts: DataFrame) -> DataFrame:
    """Sum of views per non-null owner, repeats counted (partial aggregation per task)."""
    return (
        posts.where(F.col("owner").isNotNull())
        .groupBy("owner")
        .agg(F.sum("views").cast("bigint").alias("total_views"))
    )


def owner_order() -> list[Column]:
    return [F.col("total_views").desc_nulls_last(), F.col("owner").asc()]



def top_owners(posts: DataFrame, n: int | None = 3) -> DataFrame:
    """Owners with the highest total views, ranked; ``n=None`` ranks every owner."""
    ranked = top_rows(owner_totals(posts), owner_order(), "owner_rank", n)
    return ranked.select("owner_rank", "owner", "total_views")
