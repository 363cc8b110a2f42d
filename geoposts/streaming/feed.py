"""Ingest delivered feed lines, as a stream, into the latest clean version of each post.

One streaming query reads the deliveries.  Spark's file source remembers in the
checkpoint which files it has given out, so a restart goes on with the next
one.  Each micro-batch appends to two plain Parquet tables:

``versions``    the valid lines as raw records, with file, line and time of delivery
``quarantine``  the rejected lines with their reasons

``publish`` takes the top-ranked version of every post from the first, cleans it
and stores the merged table.  The ranking does not depend on the order of
deliveries, and a version stored twice changes nothing, so neither late files
nor a batch repeated after a failure do harm.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geoposts.functions.columns import DEFAULT_DATE_FORMATS
from geoposts.operators.versions import clean_top_versions, top_versions
from geoposts.plans.load import new_run, read_clean, write_partitioned
from geoposts.sources.feed import lines_of_files, quarantine_lines, valid_versions
from geoposts.sources.schema import FEED_SCHEMA


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed lines stored as Parquet files (file_name, line_no, delivered_at, line) as a stream."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_delivery_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered JSON Lines files under ``root`` as a stream of numbered lines.

    Each file is read whole, so line numbers are exact; ``delivered_at`` is
    the file's modification time.
    """
    from geoposts.plans.storage import qualified

    reader = spark.readStream.format("text").option("wholetext", True).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(root).select(
        F.col("value"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("delivered_at"),
    )
    return lines_of_files(files, qualified(spark, root))


def start_ingest(lines: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Store the versions and the rejected lines of a stream of feed lines under ``root``."""

    def write(batch: DataFrame, _: int) -> None:
        valid_versions(batch).write.mode("append").parquet(f"{root}/versions")
        quarantine_lines(batch).write.mode("append").parquet(f"{root}/quarantine")

    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", f"{root}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def publish(
    spark: SparkSession, root: str, as_of: str | datetime, formats: Sequence[str] = DEFAULT_DATE_FORMATS
) -> DataFrame:
    """Write the current clean version of every post stored under ``root`` as a new table; return it."""
    path = new_run(f"{root}/tables")
    versions = spark.read.parquet(f"{root}/versions")
    write_partitioned(clean_top_versions(top_versions(versions, formats), as_of, formats), path)
    return read_clean(spark, path)


def quarantined(spark: SparkSession, root: str) -> DataFrame:
    """All rejected lines; those of a repeated batch count once."""
    return spark.read.parquet(f"{root}/quarantine").dropDuplicates(["file_name", "line_no"])
