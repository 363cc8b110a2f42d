"""Declared schemas of raw and clean posts.

Raw records are read with a declared schema, never an inferred one: inference
costs a full pass over the input and gives data-dependent types.  Uncertain
scalars (counts, dates) are read as text and converted with ``try_`` functions
during cleaning, so a malformed value becomes null instead of failing a job.
"""

from pyspark.sql import types as T

# The 35 top-level fields of a crawled post record, in source order.
RAW_FIELDS = [
    T.StructField("id", T.StringType()),
    T.StructField("media", T.StringType()),
    T.StructField("views", T.StringType()),
    T.StructField("placeId", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("owner", T.StructType([T.StructField("username", T.StringType())])),
    T.StructField(
        "geoData",
        T.StructType(
            [
                T.StructField("latitude", T.DoubleType()),
                T.StructField("longitude", T.DoubleType()),
                T.StructField("accuracy", T.IntegerType()),
            ]
        ),
    ),
    T.StructField("tags", T.ArrayType(T.StructType([T.StructField("value", T.StringType())]))),
    T.StructField("dateTaken", T.StringType()),
    T.StructField("datePosted", T.StringType()),
    T.StructField("lastUpdate", T.StringType()),
    T.StructField("familyFlag", T.BooleanType()),
    T.StructField("friendFlag", T.BooleanType()),
    T.StructField("publicFlag", T.BooleanType()),
    T.StructField("hasPeople", T.BooleanType()),
    T.StructField("comments", T.StringType()),
    T.StructField("favorite", T.BooleanType()),
    T.StructField("primary", T.BooleanType()),
    T.StructField("notes", T.ArrayType(T.StringType())),
    T.StructField("pathAlias", T.StringType()),
    T.StructField("mediaStatus", T.StringType()),
    T.StructField("urls", T.StringType()),
    T.StructField("iconFarm", T.StringType()),
    T.StructField("iconServer", T.StringType()),
    T.StructField("license", T.StringType()),
    T.StructField("farm", T.StringType()),
    T.StructField("secret", T.StringType()),
    T.StructField("server", T.StringType()),
    T.StructField("originalFormat", T.StringType()),
    T.StructField("originalHeight", T.StringType()),
    T.StructField("originalSecret", T.StringType()),
    T.StructField("originalWidth", T.StringType()),
    T.StructField("rotation", T.StringType()),
]

RAW_SCHEMA = T.StructType(RAW_FIELDS)
RAW_COLUMNS = [f.name for f in RAW_FIELDS]
# The leading raw fields, from which the clean columns are made.
CLEANED_FIELDS = RAW_COLUMNS[: RAW_COLUMNS.index("hasPeople") + 1]

# Storage and rendering fields that no analysis reads; always pruned.
TECHNICAL_COLUMNS = [
    "urls",
    "iconFarm",
    "iconServer",
    "license",
    "farm",
    "secret",
    "server",
    "originalFormat",
    "originalHeight",
    "originalSecret",
    "originalWidth",
    "rotation",
]

# Optional fields kept only when they carry information over the whole input.
OPTIONAL_COLUMNS = ["comments", "favorite", "primary", "notes", "pathAlias", "mediaStatus"]

# Snake-case names for optional raw fields that survive pruning.
OPTIONAL_RENAMES = {
    "comments": "comments",
    "favorite": "favorite",
    "primary": "primary",
    "notes": "notes",
    "pathAlias": "path_alias",
    "mediaStatus": "media_status",
}

# Clean post columns, in display order, before the derived partition column.
CLEAN_COLUMNS = [
    "post_id",
    "owner",
    "media",
    "views",
    "place_id",
    "latitude",
    "longitude",
    "accuracy",
    "tags",
    "date_taken",
    "date_posted",
    "last_update",
    "title",
    "description",
    "url",
    "family_flag",
    "friend_flag",
    "public_flag",
    "has_people",
]

# The clean table as stored: the columns above plus the year taken.
POST_COLUMNS = CLEAN_COLUMNS + ["taken_year"]
POST_SCHEMA = (
    "post_id BIGINT, owner STRING, media STRING, views BIGINT, place_id STRING, latitude DOUBLE, longitude DOUBLE, "
    "accuracy INT, tags ARRAY<STRING>, date_taken TIMESTAMP_NTZ, date_posted TIMESTAMP_NTZ, last_update TIMESTAMP_NTZ, "
    "title STRING, description STRING, url STRING, family_flag BOOLEAN, friend_flag BOOLEAN, public_flag BOOLEAN, "
    "has_people BOOLEAN, taken_year INT"
)

# Delivered feed lines: which file, where in it, when it arrived, and the text.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("delivered_at", T.TimestampNTZType()),
        T.StructField("line", T.StringType()),
    ]
)
