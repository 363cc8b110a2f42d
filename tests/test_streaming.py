"""Streaming reports equal the batch reports over the same rows, across restarts."""

import pytest

from compare import spark_rows
from geoposts.operators import geo, owners, overview, tags, timeline
from geoposts.plans import queries
from geoposts.streaming import aggregates

AS_OF = "2024-01-01 00:00:00"

BATCH = {
    "summary": lambda p: overview.dataset_summary(p),
    "monthly": lambda p: timeline.monthly_stats_all_years(p),
    "tags": lambda p: tags.tag_stats(p, None),
    "owners": lambda p: owners.recent_owners(p, 20),
    "places": lambda p: geo.place_bounds(p, None),
}


def _write_parts(spark, tables, path, parts):
    queries.table(spark, tables, "post_records").repartition(parts).write.option("ignoreNullFields", False).json(path)


@pytest.mark.parametrize("kind", sorted(BATCH))
def test_stream_report_equals_batch(spark, data_root, scratch, kind):
    tables = f"{data_root}/odd"
    _write_parts(spark, tables, f"{scratch}/in", 3)
    root = f"{scratch}/state"
    stream = aggregates.read_raw_stream(spark, f"{scratch}/in", 1)
    aggregates.run_aggregate(stream, kind, root, AS_OF).awaitTermination()
    got = spark_rows(aggregates.report(spark, kind, root))
    assert got == spark_rows(BATCH[kind](queries.posts(spark, tables)))


def test_stream_restarts_from_checkpoint(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    records = queries.table(spark, tables, "post_records")
    first, second = records.randomSplit([0.5, 0.5], seed=7)
    first.write.option("ignoreNullFields", False).json(f"{scratch}/in/a")
    root = f"{scratch}/state"
    q = aggregates.run_aggregate(aggregates.read_raw_stream(spark, f"{scratch}/in/*", 1), "tags", root, AS_OF)
    q.awaitTermination()
    second.write.option("ignoreNullFields", False).json(f"{scratch}/in/b")
    q = aggregates.run_aggregate(aggregates.read_raw_stream(spark, f"{scratch}/in/*", 1), "tags", root, AS_OF)
    q.awaitTermination()
    got = spark_rows(aggregates.report(spark, "tags", root))
    assert got == spark_rows(tags.tag_stats(queries.posts(spark, tables), None))
