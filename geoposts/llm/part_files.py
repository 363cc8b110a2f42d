"""Write files of our own formats from Spark tasks into a shared folder.

Each task writes one file under a name that no other attempt uses.  Only the
files of the attempts that Spark counts as done enter the folder's list, so a
lost executor or a repeated task leaves at most an unlisted file behind.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

LIST_NAME = "_files.json"


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a path or URI (``file:/x`` as Hadoop writes it, too)."""
    if folder.startswith("file:/"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return (fs.LocalFileSystem(), folder) if folder.startswith("/") else fs.FileSystem.from_uri(folder)


def write_parts(
    df: DataFrame, folder: str, suffix: str, write: Callable[[Iterator[pa.RecordBatch], BinaryIO], dict[str, int]]
) -> list[dict]:
    """Write each non-empty partition of ``df`` with ``write``, which returns counts for the list of files.

    The list is in the order of the partitions and has the sum of these counts
    over all files before.  The driver gets one row per file, whatever the
    number of rows.
    """

    def write_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex}{suffix}"
        system, path = open_folder(folder)
        system.create_dir(path, recursive=True)

        def rest() -> Iterator[pa.RecordBatch]:
            yield first
            yield from batches

        with system.open_output_stream(f"{path}/{name}", compression=None) as out:
            counts = write(rest(), out)
        yield pa.record_batch({"part": [part], "name": [name], "counts": [json.dumps(counts)]})

    rows = df.mapInArrow(write_part, "part bigint, name string, counts string").collect()
    files, totals = [], Counter()
    for row in sorted(rows, key=lambda r: r["part"]):
        counts = json.loads(row["counts"])
        files.append({"name": row["name"], "before": dict(totals)} | counts)
        totals.update(counts)
    system, path = open_folder(folder)
    system.create_dir(path, recursive=True)
    with system.open_output_stream(f"{path}/{LIST_NAME}", compression=None) as out:
        out.write(json.dumps(files).encode())
    return files


def listed_files(folder: str) -> list[dict]:
    """The files of a folder as ``write_parts`` listed them."""
    system, path = open_folder(folder)
    with system.open_input_stream(f"{path}/{LIST_NAME}") as held:
        return json.loads(held.read())


def read_parts(
    spark: SparkSession, folder: str, read: Callable[[fs.FileSystem, str, dict], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """One DataFrame from all listed files, each read by one task."""
    files = listed_files(folder)
    names = spark.createDataFrame([(json.dumps(f),) for f in files], "file string").repartition(max(1, len(files)))

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        for batch in batches:
            for held in batch.column("file").to_pylist():
                entry = json.loads(held)
                yield from read(system, f"{path}/{entry['name']}", entry)

    return names.mapInArrow(read_files, schema)
