"""The stored clean table is reused for the same input and rebuilt when it changes."""

from builders import raw_df, raw_record
from compare import spark_rows
from geoposts.operators import cleaning
from geoposts.plans import load

AS_OF = "2024-01-01 00:00:00"


def test_stored_clean_posts_follow_the_input(spark, scratch):
    raw_df(spark, [raw_record("1"), raw_record("2", geoData=None)]).write.parquet(f"{scratch}/raw")
    source = f"{scratch}/raw"
    first = load.stored_clean_posts(spark, spark.read.parquet(source), source, f"{scratch}/store", AS_OF)
    assert [r.post_id for r in first.collect()] == [1]
    again = load.stored_clean_posts(spark, spark.read.parquet(source), source, f"{scratch}/store", AS_OF)
    assert spark_rows(again) == spark_rows(first)
    raw_df(spark, [raw_record("3")]).write.mode("append").parquet(f"{scratch}/raw")
    grown = load.stored_clean_posts(spark, spark.read.parquet(source), source, f"{scratch}/store", AS_OF)
    assert sorted(r.post_id for r in grown.collect()) == [1, 3]
    expected = cleaning.clean_posts(spark.read.parquet(source), AS_OF)
    assert spark_rows(grown) == spark_rows(expected)
