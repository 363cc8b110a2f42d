"""Suggested tags: complete, free of the later posts' own tags, and better than the most common tags."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from builders import post, posts_df
from geoposts.operators.suggestions import suggest_tags
from geoposts.plans import queries

SINCE = dt.datetime(2021, 1, 1)


def test_suggestions_beat_the_most_common_tags(spark, data_root):
    posts = queries.current_posts(spark, f"{data_root}/sf0.01").cache()
    found = suggest_tags(posts, SINCE).collect()
    rows = [(r.post_id, r.date_posted, {t for t in r.tags if t is not None}) for r in posts.collect() if r.date_posted]
    common = Counter(t for _, posted, tags in rows if posted < SINCE for t in tags)
    later = {i: tags for i, posted, tags in rows if posted >= SINCE}
    assert Counter(r.post_id for r in found) == dict.fromkeys(later, 5)
    assert len({(r.post_id, r.tag) for r in found}) == len({(r.post_id, r["rank"]) for r in found}) == len(found)
    assert all(r.tag in common for r in found)
    tagged = {i: tags for i, tags in later.items() if tags}
    hits = sum(r.tag in tagged.get(r.post_id, ()) for r in found)
    top = [t for t, _ in common.most_common(5)]
    assert hits > 1.1 * sum(t in tags for tags in tagged.values() for t in top)


def test_own_tags_of_later_posts_do_not_matter(spark):
    day = dt.timedelta(days=1)
    rows = [
        post(i, owner=f"u{i % 3}", tags=[f"own{i % 3}", "all", None], date_posted=SINCE - (i + 1) * day) for i in range(60)
    ]
    later = [post(100 + i, owner=f"u{i}", tags=["new"], date_posted=SINCE, place_id=None, latitude=None) for i in range(4)]
    posts = posts_df(spark, [*rows, *later, post(200, date_posted=None)])
    found = {(r.post_id, r["rank"]): r.tag for r in suggest_tags(posts, SINCE, n=2).collect()}
    assert len(found) == 8
    assert all({found[100 + i, 1], found[100 + i, 2]} == {"all", f"own{i}"} for i in range(3))
    changed = posts.withColumn("tags", F.when(F.col("date_posted") >= SINCE, F.array(F.lit("x"))).otherwise(F.col("tags")))
    assert found == {(r.post_id, r["rank"]): r.tag for r in suggest_tags(changed, SINCE, n=2).collect()}


def test_no_earlier_posts_give_no_suggestions(spark):
    assert suggest_tags(posts_df(spark, [post(1, date_posted=SINCE)]), SINCE).count() == 0
    assert suggest_tags(posts_df(spark, []), SINCE).count() == 0
