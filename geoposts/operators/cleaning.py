"""From raw records to clean posts: profile, prune, flatten, parse dates.

The cleaning rules, in the order they apply:

1. Pruning is decided over **all** raw rows, before any row is dropped.  The
   twelve technical columns always go; an optional column goes when it
   carries no information (``profile_columns``).
2. Rows without a location record are dropped; location, owner and tags are
   flattened; a missing description reads 'No description'; missing flags
   read false; view counts and ids become integers (null when malformed).
3. Years 1000 and 0001 of the time taken are repaired to 2000 and 2001, the
   three dates are parsed, and a row is dropped only when it was posted after
   the cut-off or before it was taken.  Equal and null dates survive.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoposts.functions.columns import DEFAULT_DATE_FORMATS, parse_timestamp, repair_years, to_long
from geoposts.sources.schema import (
    CLEAN_COLUMNS,
    CLEANED_FIELDS,
    OPTIONAL_RENAMES,
    POST_COLUMNS,
    TECHNICAL_COLUMNS,
)


def _informative(name: str, c: Column) -> Column | None:
    """Aggregate telling whether an optional column carries information, or None."""
    if name == "comments":
        return F.count_if(~c.eqNullSafe(F.lit("0"))) > 0
    if name in ("favorite", "primary"):
        return F.count_if(c) > 0
    if name == "notes":
        return F.count_if(c.isNull() | (F.size(c) > 0)) > 0
    if name == "pathAlias":
        return F.count_if(~c.eqNullSafe(F.lit(""))) > 0
    if name == "mediaStatus":
        # Exactly one distinct value, null counting as a value, without a
        # distinct aggregate: all null, or no null and min equal to max.
        n_null = F.count_if(c.isNull())
        n_set = F.count(c)
        single = ((n_set == 0) & (n_null > 0)) | ((n_null == 0) & (n_set > 0) & (F.min(c) == F.max(c)))
        return ~single
    return None


def profile_columns(raw: DataFrame) -> DataFrame:
    """Type, null count, null ratio and informativeness of every raw column.

    One aggregate pass computes every figure; the single result row is turned
    into one row per column with ``inline``, so nothing is collected.
    """
    total = F.count(F.lit(1))
    aggs = [total.alias("_rows")]
    for name in raw.columns:
        c = F.col(f"`{name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"_null_{name}"))
        flag = _informative(name, c)
        if name in TECHNICAL_COLUMNS:
            flag = F.lit(False)
        elif flag is None:
            flag = F.lit(True)
        aggs.append(flag.alias(f"_info_{name}"))
    stats = raw.agg(*aggs)
    types = {f.name: f.dataType.simpleString() for f in raw.schema.fields}
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(types[name]).alias("data_type"),
                F.col(f"`_null_{name}`").cast("bigint").alias("n_null"),
                F.try_divide(F.col(f"`_null_{name}`").cast("double"), F.col("_rows").cast("double")).alias(
                    "null_ratio"
                ),
                F.col(f"`_info_{name}`").alias("informative"),
            )
            for name in raw.columns
        ]
    )
    return stats.select(F.inline(rows))


def uninformative_columns(raw: DataFrame) -> list[str]:
    """Names of the columns pruning removes; ``id`` is always kept.

    Runs one aggregate job and collects one small row per column.
    """
    profile = profile_columns(raw).where(~F.col("informative")).select("column_name").collect()
    return [r.column_name for r in profile if r.column_name != "id"]


def prune_columns(raw: DataFrame, drop: Sequence[str] | None = None) -> DataFrame:
    """Drop technical columns and optional columns without information, keeping every row.

    ``drop`` may be given when the decision was already made over the whole
    input; otherwise it is computed here with ``profile_columns``.
    """
    names = list(drop) if drop is not None else uninformative_columns(raw)
    keep = [c for c in raw.columns if c not in set(names)]
    return raw.select(*[F.col(f"`{c}`") for c in keep])


def flatten_posts(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Keep geotagged rows and flatten location, owner and tags.

    Dates stay as raw text (see ``clean_timestamps``).  Surviving optional
    columns follow the clean ones, renamed to snake case, and then those in
    ``keep`` as they are.
    """
    return flatten_records(raw.where(F.col("geoData").isNotNull()), keep)


def flatten_records(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The columns of ``flatten_posts`` for every row, also for those without a location."""
    present = set(raw.columns)

    def flag(name: str) -> Column:
        return F.coalesce(F.col(name).cast("boolean"), F.lit(False)) if name in present else F.lit(False)

    clean = [
        F.col("id").try_cast("bigint").alias("post_id"),
        F.col("owner.username").alias("owner"),
        F.col("media"),
        to_long("views").alias("views"),
        F.col("placeId").alias("place_id"),
        F.col("geoData.latitude").alias("latitude"),
        F.col("geoData.longitude").alias("longitude"),
        F.col("geoData.accuracy").alias("accuracy"),
        F.coalesce(F.col("tags.value"), F.array().cast("array<string>")).alias("tags"),
        F.col("dateTaken").alias("date_taken"),
        F.col("datePosted").alias("date_posted"),
        F.col("lastUpdate").alias("last_update"),
        F.col("title"),
        F.coalesce(F.col("description"), F.lit("No description")).alias("description"),
        F.col("url"),
        flag("familyFlag").alias("family_flag"),
        flag("friendFlag").alias("friend_flag"),
        flag("publicFlag").alias("public_flag"),
        flag("hasPeople").alias("has_people"),
    ]
    extra = [F.col(f"`{c}`").alias(OPTIONAL_RENAMES[c]) for c in OPTIONAL_RENAMES if c in present]
    return raw.select(*clean, *extra, *keep)


def _as_of(as_of: str | datetime) -> Column:
    text = as_of.strftime("%Y-%m-%d %H:%M:%S") if isinstance(as_of, datetime) else str(as_of)
    return F.to_timestamp_ntz(F.lit(text))


def parse_dates(flat: DataFrame, formats: Sequence[str] = DEFAULT_DATE_FORMATS) -> DataFrame:
    """Repair the year of time taken, then parse the three dates (unparseable → null)."""
    return flat.withColumns(
        {
            "date_taken": parse_timestamp(repair_years("date_taken"), formats),
            "date_posted": parse_timestamp("date_posted", formats),
            "last_update": parse_timestamp("last_update", formats),
        }
    )


def impossible(as_of: str | datetime) -> Column:
    """True for rows posted after ``as_of`` or before they were taken; never null."""
    posted, taken = F.col("date_posted"), F.col("date_taken")
    return F.coalesce(posted > _as_of(as_of), F.lit(False)) | F.coalesce(posted < taken, F.lit(False))


def clean_timestamps(
    flat: DataFrame, as_of: str | datetime, formats: Sequence[str] = DEFAULT_DATE_FORMATS
) -> DataFrame:
    """Parse dates and drop rows posted in the future or before being taken."""
    return parse_dates(flat, formats).where(~impossible(as_of))


def with_taken_year(posts: DataFrame) -> DataFrame:
    """Append ``taken_year`` (year of time taken) after the clean columns."""
    extra = [c for c in posts.columns if c not in CLEAN_COLUMNS]
    return posts.select(*CLEAN_COLUMNS, F.year("date_taken").alias("taken_year"), *extra)


def clean_posts(
    raw: DataFrame,
    as_of: str | datetime,
    formats: Sequence[str] = DEFAULT_DATE_FORMATS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """The 20 clean post columns from raw records, without optional columns but with those in ``keep``.

    Pruning does not change these columns, so analyses build on this plan
    directly and Catalyst reads only the raw fields each analysis needs.
    """
    flat = flatten_posts(raw.select(*CLEANED_FIELDS, *keep), keep)
    return with_taken_year(clean_timestamps(flat, as_of, formats)).select(*POST_COLUMNS, *keep)


def rejected_posts(raw: DataFrame, as_of: str | datetime, formats: Sequence[str] = DEFAULT_DATE_FORMATS) -> DataFrame:
    """The raw rows cleaning removes, each with its reason, repeats kept.

    'no_location' when there is no location record, else 'posted_after_as_of'
    or 'posted_before_taken'.  Together with the clean rows they make up the
    input exactly.
    """
    flat = raw.select(
        "id",
        F.col("geoData").isNull().alias("_no_geo"),
        F.col("dateTaken").alias("date_taken"),
        F.col("datePosted").alias("date_posted"),
    )
    dated = flat.withColumns(
        {
            "date_taken": parse_timestamp(repair_years("date_taken"), formats),
            "date_posted": parse_timestamp("date_posted", formats),
        }
    )
    reason = (
        F.when(F.col("_no_geo"), F.lit("no_location"))
        .when(F.coalesce(F.col("date_posted") > _as_of(as_of), F.lit(False)), F.lit("posted_after_as_of"))
        .when(F.coalesce(F.col("date_posted") < F.col("date_taken"), F.lit(False)), F.lit("posted_before_taken"))
    )
    return dated.select("id", reason.alias("reason")).where(F.col("reason").isNotNull())
