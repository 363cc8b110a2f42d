"""The load job: raw records in, a stored clean posts table out.

Steps, each a Spark job:

1. read raw JSON Lines with the declared schema (malformed lines read as
   null rows) and store them as a Parquet snapshot, so JSON is parsed once;
2. decide column pruning with one profile aggregate over **all** rows;
3. flatten, repair and parse dates, drop impossible rows;
4. write the clean table as Parquet partitioned by ``taken_year``.

Runs never overwrite earlier ones.  Each run writes into its own folder; a
later call reuses the latest clean table that Spark has marked as complete,
unless ``refresh`` asks for a new run.

``stored_clean_posts`` is the same clean table keyed by the version of its
input, which the named analyses share; ``export_csv`` and
``read_csv_posts`` are the CSV sink and its exact read-back.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoposts.functions.columns import DEFAULT_DATE_FORMATS
from geoposts.operators.cleaning import (
    clean_timestamps,
    flatten_posts,
    prune_columns,
    uninformative_columns,
    with_taken_year,
)
from geoposts.plans import storage
from geoposts.sources.raw import read_posts
from geoposts.sources.schema import POST_COLUMNS, POST_SCHEMA


def write_partitioned(df: DataFrame, path: str, column: str = "taken_year") -> None:
    """Write Parquet partitioned by ``column``.

    A rebalance on the partition column lets adaptive execution split a
    heavy year across several tasks and merge light ones, so each task writes
    few, reasonably sized files.
    """
    df.hint("rebalance", column).write.partitionBy(column).parquet(path)


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread an input that arrives in fewer partitions than the cluster has cores.

    A single small file (or a bounded read) is one partition, so every later
    pass would run as one task.  Large inputs have more partitions than
    cores and are left alone: no extra shuffle where it would cost.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def new_run(folder: str) -> str:
    """A new folder below ``folder``; names follow the time they were made."""
    return f"{folder}/{time.time_ns():020d}-{uuid.uuid4().hex}"


def read_clean(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored clean table with its columns in clean order."""
    if storage.list_names(spark, path) == ["_SUCCESS"]:
        # A table without rows has no files.
        return spark.createDataFrame([], POST_SCHEMA)
    table = spark.read.parquet(path)
    extra = [c for c in table.columns if c not in POST_COLUMNS]
    year = F.col("taken_year").cast("int").alias("taken_year")
    return table.select(*[year if c == "taken_year" else F.col(c) for c in POST_COLUMNS], *extra)


def _latest_run(spark: SparkSession, dst: str) -> DataFrame | None:
    """The clean table of the last complete run."""
    for name in reversed(storage.list_names(spark, dst)):
        if storage.exists(spark, f"{dst}/{name}/clean/_SUCCESS"):
            return read_clean(spark, f"{dst}/{name}/clean")
    return None


def _source_version(spark: SparkSession, src: str | list[str] | DataFrame) -> str:
    if isinstance(src, DataFrame):
        files = src.inputFiles()
        return f"{src.semanticHash()}|{storage.fingerprint(spark, *files) if files else ''}"
    return storage.fingerprint(spark, *([src] if isinstance(src, str) else src))


def prepare_posts(
    spark: SparkSession,
    src: str | list[str] | DataFrame,
    dst: str,
    as_of: str | datetime,
    max_rows: int | None = None,
    refresh: bool = False,
    formats: Sequence[str] = DEFAULT_DATE_FORMATS,
) -> DataFrame:
    """Run the whole load once, store the clean table, and reuse it afterwards.

    ``src`` is a path (or paths) of raw JSON Lines files, or a DataFrame with
    the raw columns.  A stored table is reused only for the same version of
    the source and the same ``as_of``, ``max_rows`` and ``formats``; each such
    request has a folder under ``dst`` with its runs: ``<run>/raw`` (snapshot)
    and ``<run>/clean`` (partitioned by ``taken_year``).
    """
    if max_rows is not None and isinstance(src, DataFrame):
        raise ValueError("max_rows needs files: the rows of a DataFrame have no first")
    asked = f"{_source_version(spark, src)}|{as_of}|{max_rows}|{list(formats)}"
    dst = f"{dst}/{hashlib.sha1(asked.encode()).hexdigest()}"
    if not refresh:
        stored = _latest_run(spark, dst)
        if stored is not None:
            return stored
    base = new_run(dst)
    if isinstance(src, DataFrame):
        raw = src
    else:
        raw = read_posts(spark, src, max_rows)
    spread_small_input(raw).write.parquet(f"{base}/raw")
    snapshot = spark.read.parquet(f"{base}/raw")
    drop = uninformative_columns(snapshot)
    clean = with_taken_year(clean_timestamps(flatten_posts(prune_columns(snapshot, drop)), as_of, formats))
    write_partitioned(clean, f"{base}/clean")
    return read_clean(spark, f"{base}/clean")


def stored_clean_posts(
    spark: SparkSession,
    raw: DataFrame,
    source_path: str,
    root: str,
    as_of: str | datetime,
    formats: Sequence[str] = DEFAULT_DATE_FORMATS,
) -> DataFrame:
    """The 20 clean columns of ``raw``, stored once per input version and reused.

    The stored table lives under ``root`` in a folder named for the input's
    path, size and modification time and the cut-off, so a changed input is
    cleaned again rather than served stale.  Analyses then read a columnar,
    year-partitioned table instead of parsing raw records each time.
    """
    key = hashlib.sha1(f"{storage.fingerprint(spark, source_path)}|{as_of}|{list(formats)}".encode()).hexdigest()
    dst = f"{root}/{key}"
    stored = _latest_run(spark, dst)
    if stored is None:
        from geoposts.operators.cleaning import clean_posts

        path = f"{new_run(dst)}/clean"
        write_partitioned(clean_posts(spread_small_input(raw), as_of, formats), path)
        stored = read_clean(spark, path)
    return stored.select(*POST_COLUMNS)


def export_csv(posts: DataFrame, path: str) -> None:
    """Write the clean table as CSV with a header row and no index column.

    CSV has no array type, so tags are written as JSON array text;
    timestamps as 'yyyy-MM-dd HH:mm:ss'.  Fields holding commas, quotes or
    newlines are quoted.
    """
    out = posts.withColumn("tags", F.to_json("tags"))
    (
        out.write.option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", '""')
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path)
    )


def read_csv_posts(spark: SparkSession, path: str, columns: Sequence[str] = POST_COLUMNS) -> DataFrame:
    """Read exported CSV back with the clean types, tags parsed from their JSON text."""
    schema = POST_SCHEMA.replace("ARRAY<STRING>", "STRING")
    table = (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "")
        # An unquoted empty field is a null; a quoted one ("") is the empty text.
        .option("nullValue", "\u0000")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path)
    )
    return table.withColumn("tags", F.from_json("tags", "array<string>")).select(*columns)
