"""Keep the values of a streaming aggregate in a plain Parquet table.

Spark's state store holds each key's running value, and the query's checkpoint
its progress.  In update mode, every micro-batch gives the new value of each
key that it changed.  ``start_upserts`` appends these rows with the number of
their batch, and ``latest`` reads the newest value of every key.

A batch that is repeated after a failure has the same values, so rows that are
appended twice do not change what is read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH_COLUMN = "_batch_id"


def start_upserts(aggregated: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the changed rows of a streaming aggregate to the table at ``path``.

    ``available_now`` processes everything available, in several micro-batches
    when the source limits their size, then stops.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)

    writer = aggregated.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def latest(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Newest value of every key, by one aggregate."""
    rows = spark.read.parquet(path)
    values = F.struct(*[c for c in rows.columns if c not in (*keys, BATCH_COLUMN)])
    newest = rows.groupBy(*keys).agg(F.max_by(values, BATCH_COLUMN).alias("_newest"))
    return newest.select(*keys, "_newest.*")
