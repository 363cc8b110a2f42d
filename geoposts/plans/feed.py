"""The feed upsert job: merge delivered files into the clean posts table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from geoposts.functions.columns import DEFAULT_DATE_FORMATS
from geoposts.operators.versions import as_versions, clean_top_versions, top_versions
from geoposts.sources.feed import valid_versions
from geoposts.streaming.feed import publish, start_ingest


def upsert_feed(
    spark: SparkSession,
    root: str,
    deliveries: DataFrame,
    as_of: str | datetime,
    records: DataFrame | None = None,
    formats: Sequence[str] = DEFAULT_DATE_FORMATS,
) -> DataFrame:
    """Apply what ``deliveries`` has that is new to the table under ``root``; return the current table.

    ``deliveries`` is a stream of feed lines (see ``streaming.feed``).  Each of
    its files is applied once, also after a stop.  ``records`` are the raw rows
    of a dump; they are stored with every call that has them, which repeats do
    not change, and count as delivered before any feed line.
    """
    if records is not None:
        as_versions(records).write.mode("append").parquet(f"{root}/versions")
    start_ingest(deliveries, root).awaitTermination()
    return publish(spark, root, as_of, formats)


def latest_feed_posts(
    lines: DataFrame, as_of: str | datetime, formats: Sequence[str] = DEFAULT_DATE_FORMATS
) -> DataFrame:
    """Batch form of the feed ingest: the current clean version of every fed post."""
    return clean_top_versions(top_versions(valid_versions(lines), formats), as_of, formats)
