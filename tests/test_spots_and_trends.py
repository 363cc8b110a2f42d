"""Photo spots, tag trends and delivery reports on small tables with odd rows."""

import datetime as dt
import json
import math

from builders import post, posts_df
from geoposts.operators import spots, trends

TILE = 360 / 2**16


def test_a_spot_reaches_across_the_meridian(spark):
    def at(i, column, **kw):
        return post(i, latitude=-0.001, longitude=-180 + (column + 0.5) * TILE, **kw)

    rows = [
        at(1, 0, owner="a", tags=["sea", None, "sea"]),
        at(2, 0, owner="b", tags=["sky"]),
        at(3, 65535, owner="a", tags=["sky", "sea"]),
        at(4, 65534, owner=None, tags=["unowned"]),
        at(5, 100, owner=None, tags=["unowned"]),
        at(5, 100, owner=None, tags=["unowned"]),
        at(6, 102, owner="c", tags=[]),
        post(7, latitude=None),
    ]
    found = {(r.x, r.y): tuple(r)[2:] for r in spots.photo_spots(posts_df(spark, rows)).collect()}
    assert found == {(0, 32768): (3, 4, 2, "sky"), (100, 32768): (1, 2, 0, None), (102, 32768): (1, 1, 1, None)}
    assert spots.photo_spots(posts_df(spark, [])).count() == 0


def test_long_paths_end_at_their_centre(spark):
    """A row of tiles, each with one more post than the last, is one spot."""
    rows = [post(i * 100 + k, latitude=0.001, longitude=(i + 0.5) * TILE) for i in range(13) for k in range(i + 1)]
    (spot,) = spots.photo_spots(posts_df(spark, rows)).collect()
    assert tuple(spot) == (32768 + 12, 32767, 13, len(rows), 1, None)


def test_trends_compare_shares_of_posts(spark):
    def taken(i, year, month, tags):
        return post(i, date_taken=dt.datetime(year, month, 5), tags=tags)

    before = [taken(i, 2019, 1 + i % 12, ["old"] if i % 2 else ["both"]) for i in range(24)]
    now = [taken(100 + i, 2020, 1, ["new", "new", "both"] if i < 3 else [None]) for i in range(4)]
    undated = [post(200, date_taken=None, tags=["new"])]
    found = trends.tag_trends(posts_df(spark, before + now + now[:1] + undated)).where("year = 2020").collect()
    assert [(r.month, r.rank, r.tag, r.n_posts, r.n_before) for r in found] == [(1, 1, "new", 3, 0), (1, 2, "both", 3, 12)]
    cells = [(3, 4 * 3 / 28), (1, 4 * 25 / 28), (24, 24 * 25 / 28)]
    assert found[0].score == round(2 * sum(o * math.log(o / e) for o, e in cells), 6)
    assert trends.tag_trends(posts_df(spark, [])).count() == 0
