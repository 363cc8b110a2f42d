"""The history of posts: when each version was current, whatever the order of deliveries."""

import datetime as dt

from pyspark.sql import functions as F

from builders import raw_df, raw_record
from compare import spark_rows
from geoposts.operators.versions import as_versions, key_versions, post_history
from geoposts.plans import queries
from geoposts.sources.schema import CLEANED_FIELDS, OPTIONAL_COLUMNS, TECHNICAL_COLUMNS

AS_OF = "2024-01-01 00:00:00"


def delivered(spark, rows):
    """Raw records with the time and line of their delivery."""
    df = as_versions(raw_df(spark, rows))
    time = F.lit(dt.datetime(2023, 1, 1)).cast("timestamp_ntz")
    return df.withColumns({"file_name": F.lit("f"), "line_no": F.col("title").cast("bigint"), "delivered_at": time})


def test_periods_of_versions(spark):
    def version(i, day, views, **kw):
        return raw_record(i, lastUpdate=day and f"2023-01-{day:02} 00:00:00", views=str(views), title=str(kw.pop("line", 1)), **kw)

    rows = [
        version("1", 5, 50), version("1", None, 1), version("1", 2, 20, geoData=None), version("1", 9, 70),
        # Two versions of one time: the later line counts.
        version("1", 5, 60, line=2), version("2", 1, 5), version("x", 1, 5), version("3", 1, 5, datePosted="2030-01-01 00:00:00"),
        version("4", 1, 5), version("4", 2, 6, geoData=None),
    ]
    found = post_history(delivered(spark, rows), AS_OF)
    got = [(r.post_id, r.version, r.valid_from and r.valid_from.day, r.valid_to and r.valid_to.day, r.views, r.views_gained) for r in found.collect()]
    expected = [
        (1, 1, None, 2, 1, None), (1, 2, 5, 9, 60, 59), (1, 3, 9, None, 70, 10), (2, 1, 1, None, 5, None), (4, 1, 1, 2, 5, None),
    ]
    assert sorted(got) == expected
    again = post_history(delivered(spark, rows[::-1] + rows), AS_OF)
    assert spark_rows(again) == spark_rows(found)


def test_versions_carry_only_fields_that_cleaning_reads(spark):
    """Choosing among versions moves whole records, so unused fields would cost at every step."""
    carried = key_versions(delivered(spark, [raw_record("1")])).schema["v"].dataType.names
    assert carried == CLEANED_FIELDS
    assert not set(carried) & {*TECHNICAL_COLUMNS, *OPTIONAL_COLUMNS}
