"""Plan shapes: pushdown, bounded top-k, no Python rows or cross products in hot paths."""

import pytest

from geoposts.plans import queries


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["tag_stats_by_uses", "top_posts_each", "top_owners", "place_bounds", "recent_owners", "owner_report",
     "monthly_stats", "dataset_summary", "owner_itineraries", "owner_top_tagset"],
)
def test_no_python_or_cartesian(spark, data_root, name):
    text = plan(getattr(queries, name)(spark, f"{data_root}/sf0.001"))
    for bad in ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_scan_reads_only_needed_columns(spark, data_root):
    text = plan(queries.tag_stats_by_uses(spark, f"{data_root}/sf0.001"))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    for unused in ("title", "description", "url", "secret", "rotation"):
        assert f"{unused}:" not in scan.split("ReadSchema")[1]


def test_top_k_is_bounded(spark, data_root):
    assert "TakeOrderedAndProject" in plan(queries.top_posts_any(spark, f"{data_root}/sf0.001"))
    assert "TakeOrderedAndProject" in plan(queries.preview_posts(spark, f"{data_root}/sf0.001"))


def test_per_group_top_k_limits_before_shuffle(spark, data_root):
    text = optimized(queries.owner_itineraries_all(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in text


def test_one_year_reads_one_partition(spark, data_root):
    text = plan(queries.monthly_stats(spark, f"{data_root}/sf0.001"))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "PartitionFilters: [isnotnull(taken_year" in scan and "= 2019)" in scan
    assert "date_taken:timestamp_ntz" in scan and "title:" not in scan


@pytest.mark.parametrize("name", ["top_posts_each", "monthly_stats_all_years", "tag_stats_all"])
def test_posts_are_read_once(spark, data_root, name):
    query = getattr(queries, name)(spark, f"{data_root}/sf0.001")
    assert optimized(query).count("Relation [") == 1
