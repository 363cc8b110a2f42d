"""Small clean-post and raw-record tables built inside tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from geoposts.sources.schema import RAW_SCHEMA

POST_SCHEMA = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("owner", T.StringType()),
        T.StructField("media", T.StringType()),
        T.StructField("views", T.LongType()),
        T.StructField("place_id", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("accuracy", T.IntegerType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("date_taken", T.TimestampNTZType()),
        T.StructField("date_posted", T.TimestampNTZType()),
        T.StructField("last_update", T.TimestampNTZType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("family_flag", T.BooleanType()),
        T.StructField("friend_flag", T.BooleanType()),
        T.StructField("public_flag", T.BooleanType()),
        T.StructField("has_people", T.BooleanType()),
        T.StructField("taken_year", T.IntegerType()),
    ]
)

DAY = dt.datetime(2020, 1, 1)


def post(post_id: int, **kw) -> dict:
    row = {
        "post_id": post_id,
        "owner": "u",
        "media": "photo",
        "views": 1,
        "place_id": "p",
        "latitude": 1.0,
        "longitude": 1.0,
        "accuracy": 16,
        "tags": [],
        "date_taken": DAY,
        "date_posted": DAY,
        "last_update": DAY,
        "title": "t",
        "description": "No description",
        "url": "u",
        "family_flag": False,
        "friend_flag": False,
        "public_flag": True,
        "has_people": False,
    }
    row.update(kw)
    row["taken_year"] = row["date_taken"].year if row["date_taken"] is not None else None
    return row


def posts_df(spark, rows: list[dict]):
    names = [f.name for f in POST_SCHEMA.fields]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], POST_SCHEMA)


def raw_record(id_: str, **kw) -> dict:
    row = {f.name: None for f in RAW_SCHEMA.fields}
    row.update(
        {
            "id": id_,
            "media": "photo",
            "views": "1",
            "placeId": "p",
            "owner": {"username": "u"},
            "geoData": {"latitude": 1.0, "longitude": 1.0, "accuracy": 16},
            "tags": [{"value": "a"}],
            "dateTaken": "2020-01-01 10:00:00",
            "datePosted": "2020-01-02 10:00:00",
            "lastUpdate": "2020-01-03 10:00:00",
            "familyFlag": False,
            "friendFlag": False,
            "publicFlag": True,
            "hasPeople": False,
        }
    )
    row.update(kw)
    return row


def raw_df(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(r[f.name] for f in RAW_SCHEMA.fields) for r in rows], RAW_SCHEMA)
