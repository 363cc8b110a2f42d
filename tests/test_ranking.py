"""Ranks over whole tables, top-n prefixes and independence from the layout."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import spark_rows
from geoposts.operators import owners, ranking
from geoposts.plans import queries


def test_global_rank_matches_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("v"), F.col("id").alias("k")).repartition(7)
    order = [F.col("v").desc(), F.col("k").asc()]
    got = spark_rows(ranking.global_rank(df, order, "r"))
    expected = spark_rows(df.withColumn("r", F.row_number().over(Window.orderBy(*order))))
    assert got == expected


def test_top_n_is_prefix_of_top_n_plus_one(spark, data_root):
    posts = queries.posts(spark, f"{data_root}/sf0.01")
    small = spark_rows(ranking.top_owners(posts, 5))
    large = spark_rows(ranking.top_owners(posts, 6))
    assert set(small) <= set(large)
    every = spark_rows(ranking.top_owners(posts, None).where("owner_rank <= 6"))
    assert every == large


def test_results_survive_repartitioning(spark, data_root):
    posts = queries.posts(spark, f"{data_root}/odd")
    a = spark_rows(owners.recent_owners(posts, None))
    b = spark_rows(owners.recent_owners(posts.repartition(13, "post_id"), None))
    assert a == b
    spread = posts.repartition(3)
    assert spark_rows(ranking.top_posts(posts, 10, "each")) == spark_rows(ranking.top_posts(spread, 10, "each"))


def test_first_rows_and_all_ranks_agree(spark):
    df = spark.range(0, 3000).select((F.col("id") * 31 % 3001).alias("v"), F.col("id").alias("k")).repartition(5)
    order = [F.col("v").desc(), F.col("k").asc()]
    some = spark_rows(ranking.top_rows(df, order, "r", 700))
    assert spark_rows(ranking.top_rows(df, order, "r", None).where("r <= 700")) == some
    firsts = [tuple(r) for r in ranking.first_rows(df, order, 700).collect()]
    assert firsts == [r[:2] for r in sorted(some, key=lambda r: r[2])]


def test_many_first_rows_are_ranked_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(ranking, "TOP_ROWS", 10)
    df = spark.range(500).repartition(7)
    assert [r.id for r in ranking.first_rows(df, [F.desc("id")], 120).collect()] == list(range(499, 379, -1))
