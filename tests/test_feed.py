"""Feed lines: validation, file reading, and upserts that survive stops and reordering."""

import datetime as dt
import json
import os

from compare import spark_rows
from geoposts.plans import feed as feed_job
from geoposts.plans import queries
from geoposts.sources.schema import FEED_SCHEMA, POST_COLUMNS
from geoposts.streaming.feed import quarantined, read_feed_stream

AS_OF = "2024-01-01 00:00:00"
T0 = dt.datetime(2023, 8, 1)


def record(id_, views, last_update, lat=1.0, **extra):
    # A made-up post record for the test.
    rec = {
        "id": id_,
        "media": "photo",
        "views": views,
        "owner": {"username": "u"},
        "geoData": {"latitude": lat, "longitude": 2.0, "accuracy": 16} if lat is not None else None,
        "tags": [{"value": "a"}],
        "dateTaken": "2020-01-01 10:00:00",
        "datePosted": "2020-01-02 10:00:00",
        "lastUpdate": last_update,
    }
    rec.update(extra)
    return json.dumps(rec)


def lines_df(spark, rows):
    return spark.createDataFrame(rows, FEED_SCHEMA)


def _feed(spark):
    # Revisions of two made-up posts across three files, one file late, one line repeated.
    rows = [
        ("incoming/a.jsonl", 1, T0, record("1", "10", "2023-08-01 00:00:00")),
        ("incoming/a.jsonl", 2, T0, record("2", "5", "2023-08-01 00:00:00")),
        ("incoming/b.jsonl", 1, T0 + dt.timedelta(days=2), record("1", "30", "2023-08-03 00:00:00")),
        ("incoming/b.jsonl", 2, T0 + dt.timedelta(days=2), record("2", "9", "2023-08-05 00:00:00", lat=None)),
        ("incoming/c.jsonl", 1, T0 + dt.timedelta(days=1), record("1", "20", "2023-08-02 00:00:00")),
        ("incoming/c.jsonl", 2, T0 + dt.timedelta(days=1), record("1", "30", "2023-08-03 00:00:00")),
        ("incoming/c.jsonl", 3, T0 + dt.timedelta(days=1), "broken {"),
    ]
    return lines_df(spark, rows)


def deliver(lines, folder, *names):
    """Put the lines of some delivered files into a folder that a stream reads."""
    chosen = lines.where(lines.file_name.isin([f"incoming/{name}.jsonl" for name in names]))
    chosen.coalesce(1).write.mode("append").parquet(folder)


def test_latest_version_wins(spark, scratch):
    deliver(_feed(spark), f"{scratch}/in", "a", "b", "c")
    table = feed_job.upsert_feed(spark, f"{scratch}/posts", read_feed_stream(spark, f"{scratch}/in"), AS_OF)
    assert [(r.post_id, r.views) for r in table.collect()] == [(1, 30)]


def test_restart_and_order_give_same_table(spark, scratch):
    lines, root = _feed(spark), f"{scratch}/posts"
    for names in (["b"], ["c"], ["a"], ["a", "c"]):
        deliver(lines, f"{scratch}/in", *names)
        table = feed_job.upsert_feed(spark, root, read_feed_stream(spark, f"{scratch}/in"), AS_OF)
    assert spark_rows(table) == spark_rows(feed_job.latest_feed_posts(lines, AS_OF))
    assert quarantined(spark, root).count() == 1
    stored = spark.read.parquet(f"{root}/versions").count()
    feed_job.upsert_feed(spark, root, read_feed_stream(spark, f"{scratch}/in"), AS_OF)
    assert spark.read.parquet(f"{root}/versions").count() == stored


def test_a_feed_without_posts_gives_an_empty_table(spark, scratch):
    # A deliberately broken line.
    lines_df(spark, [("f", 1, T0, "broken {")]).write.parquet(f"{scratch}/in")
    table = feed_job.upsert_feed(spark, f"{scratch}/posts", read_feed_stream(spark, f"{scratch}/in"), AS_OF)
    assert table.columns == POST_COLUMNS and table.count() == 0


def test_merged_table_has_one_row_per_post(spark, data_root):
    merged = queries.feed_upsert_posts(spark, f"{data_root}/odd")
    assert merged.count() == merged.select("post_id").distinct().count()
    assert merged.where("post_id IS NULL").count() == 0
