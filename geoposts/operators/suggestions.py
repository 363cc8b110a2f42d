"""Suggest tags for posts, learned from earlier posts.

What a post is about follows from who posted it and where.  For each owner,
place and area of the map, a profile holds the tags used most often there.  A logistic regression learns how much a tag's share in
each of these profiles counts.  Its examples are the latest of the earlier
posts, seen through profiles made without them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoposts.operators.lookups import look_up
from geoposts.operators.ranking import materialize
from geoposts.operators.tags import distinct_tags

# Tags of a profile.
PROFILE_TAGS = 20
# A profile of few posts says less: their tags' shares are taken of so many posts more.
EXTRA_POSTS = 2
# Earlier posts that only serve as examples, as a share, and how many of them at most enter the regression.
EXAMPLES, MOST_EXAMPLES = 0.2, 20_000


def contexts() -> dict[str, Column]:
    """What posts with the same profile have in common; null where a post lacks it."""
    area = F.concat_ws(" ", *[F.floor(F.col(c) * 50).cast("string") for c in ("latitude", "longitude")])
    area = F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(), area)
    return {
        "owner": F.col("owner"),
        "place": F.when(F.col("place_id") != "", F.col("place_id")),
        "area": area,
    }


def tag_profiles(posts: DataFrame, name: str) -> DataFrame:
    """The most used tags of each context of one kind, with their shares: ``<name>, n_posts, <name>_tags``."""
    held = posts.where(F.col(name).isNotNull())
    sizes = held.groupBy(name).agg(F.count(F.lit(1)).alias("n_posts"))
    uses = held.select(name, F.explode("tags").alias("tag")).groupBy(name, "tag").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy(name).orderBy(F.desc("n"), "tag")
    best = uses.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= PROFILE_TAGS)
    # At most PROFILE_TAGS entries a list.
    lists = best.groupBy(name).agg(F.array_sort(F.collect_list(F.struct("tag", "n"))).alias("uses"))
    share = F.transform("uses", lambda use: F.struct(use["tag"], use["n"] / (F.col("n_posts") + EXTRA_POSTS)))
    return sizes.join(lists, name).select(name, "n_posts", F.map_from_entries(share).alias(f"{name}_tags"))


def with_candidates(posts: DataFrame, earlier: DataFrame) -> DataFrame:
    """Add ``candidates`` to posts: tags of all their profiles, with their share in each of them.

    ``everyone`` is the profile of all earlier posts; its tags are always among them.
    """
    names = list(contexts())
    found = posts
    for name in names:
        found = look_up(found, materialize(tag_profiles(earlier, name)), [name], "n_posts", ["post_id"])
    common = tag_profiles(earlier.withColumn("everyone", F.lit("")), "everyone").first()
    shares = common["everyone_tags"] if common else {}
    everyone = F.create_map(*[F.lit(x) for pair in sorted(shares.items()) for x in pair]) if shares else F.create_map()
    everyone = everyone.cast("map<string,double>")
    found = found.withColumn("everyone_tags", everyone)
    maps = [f"{name}_tags" for name in [*names, "everyone"]]
    tags = F.array_distinct(F.flatten(F.array(*[F.coalesce(F.map_keys(m), F.array().cast("array<string>")) for m in maps])))
    entry = lambda tag: F.struct(tag.alias("tag"), *[F.coalesce(F.col(m)[tag], F.lit(0.0)).alias(m) for m in maps])
    return found.withColumn("candidates", F.transform(tags, entry)).drop(*maps)


def learn_weights(earlier: DataFrame) -> dict[str, float]:
    """How much a tag's share in each kind of profile counts."""
    maps = [f"{name}_tags" for name in [*contexts(), "everyone"]]
    since = earlier.select(F.percentile_approx(F.col("date_posted").cast("timestamp").cast("bigint"), 1 - EXAMPLES)).first()[0]
    late = F.col("date_posted").cast("timestamp").cast("bigint") > F.lit(since)
    examples = earlier.where(late & (F.size("tags") > 0)).orderBy(F.xxhash64("post_id"), "post_id").limit(MOST_EXAMPLES)
    seen = with_candidates(examples, earlier.where(~late)).select("tags", F.explode("candidates").alias("c"))
    rows = seen.select(F.array_contains("tags", F.col("c.tag")).cast("double").alias("label"), *[f"c.{m}" for m in maps])
    rows = materialize(rows)
    if rows.select("label").distinct().count() < 2:
        return dict.fromkeys(maps, 1.0)
    table = VectorAssembler(inputCols=maps, outputCol="features").transform(rows)
    model = LogisticRegression(regParam=1e-4, standardization=True).fit(table)
    return {m: round(float(w), 3) for m, w in zip(maps, model.coefficients, strict=True)}


def suggest_tags(posts: DataFrame, since: str | datetime, n: int = 5) -> DataFrame:
    """The ``n`` best tags for every post from ``since`` on: ``post_id, rank, tag``.

    Only posts before ``since`` are learned from, and tags, views and updates
    of later ones are not looked at.  Posts without a date take no part.  Post
    ids must be unique.  All suggested tags have been used before.
    """
    start = F.to_timestamp_ntz(F.lit(str(since)))
    columns = ["post_id", "date_posted", *[column.alias(name) for name, column in contexts().items()]]
    earlier = materialize(posts.where(F.col("date_posted") < start).select(*columns, distinct_tags().alias("tags")))
    later = posts.where(F.col("date_posted") >= start).select(*columns)
    weights = learn_weights(earlier)
    scored = F.transform(
        "candidates",
        lambda c: F.struct(
            F.round(-sum((c[m] * w for m, w in weights.items()), F.lit(0.0)), 9).alias("order"), c["tag"].alias("tag")
        ),
    )
    best = with_candidates(later, earlier).select("post_id", F.slice(F.array_sort(scored), 1, n).alias("best"))
    ranked = best.select("post_id", F.posexplode("best").alias("at", "found"))
    return ranked.select("post_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("found.tag").alias("tag"))
