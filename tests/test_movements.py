"""Trips, moves and windows over groups that span many partitions, against plain Python."""

import datetime as dt
import random

import pytest

from builders import post, posts_df
from geoposts.operators import movements
from geoposts.operators.lookups import look_up

START = dt.datetime(2020, 1, 1)


def test_look_up_is_a_left_join(spark, monkeypatch):
    monkeypatch.setattr("geoposts.operators.lookups.MOST_USED", 2)
    rows = [(i, None if i % 11 == 0 else "hot" if i % 3 else f"k{i % 7}") for i in range(200)]
    answers = [("hot", 130, 1.5), ("k0", 10, None), ("k1", 9, 2.5), ("k2", 1, 3.5), ("unused", 500, 0.0)]
    got = look_up(
        spark.createDataFrame(rows, "id int, key string"),
        spark.createDataFrame(answers, "key string, uses int, answer double"),
        ["key"],
        "uses",
        ["id"],
    )
    known = {key: answer for key, _, answer in answers}
    assert got.columns == ["id", "key", "answer"]
    assert sorted(map(tuple, got.collect())) == [(i, key, known.get(key)) for i, key in rows]


def test_a_pause_of_exactly_the_limit_continues_a_trip(spark):
    def at(hours, i, **kw):
        return post(i, date_taken=START + dt.timedelta(hours=hours), **kw)

    rows = [at(0, 1), at(72, 2, longitude=2.0), at(72, 2, longitude=2.0), at(144.01, 3), at(0, 4, owner="U"), at(0, 5, owner=None)]
    trips = {(r.owner, r.trip): r for r in movements.owner_trips(posts_df(spark, rows)).collect()}
    assert set(trips) == {("u", 1), ("u", 2), ("U", 1)}
    first = trips["u", 1]
    assert (first.n_posts, first.n_locations) == (3, 2)
    assert first.distance_km == pytest.approx(111.178, abs=0.001)
    assert trips["u", 2].distance_km == 0


def test_moves_need_two_places(spark):
    places = ["a", "a", "b", None, "", "a", "b"]
    rows = [post(i, place_id=p, date_taken=START + dt.timedelta(days=i)) for i, p in enumerate(places)]
    flows = movements.place_flows(posts_df(spark, rows + rows[2:3]))
    assert sorted(map(tuple, flows.collect())) == [("a", "b", 2, 1), ("b", "a", 1, 1)]
    assert movements.place_flows(posts_df(spark, [])).count() == 0
