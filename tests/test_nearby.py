"""Nearest places and map tiles against plain Python, also near the poles and the 180° meridian."""

import math
import random

from builders import post, posts_df
from geoposts.operators import nearby, tiles


def kilometres(a, b):
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    h = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_nearest_place_anywhere_on_the_globe(spark):
    chance = random.Random(5)
    corners = [(0, 180), (0, -180), (89.999, 10), (90, 0), (-89.995, -170), (60, 179.999), (45, 7), (45, 7), (-0.001, 0)]

    def near(corner):
        lat, lon = corner
        lat = max(-90.0, min(90.0, lat + chance.uniform(-0.012, 0.012)))
        lon += chance.uniform(-0.012, 0.012) / max(0.001, math.cos(math.radians(lat)))
        return round(lat, 5), round((lon + 180) % 360 - 180, 5)

    known = {near(chance.choice(corners)): f"p{i % 40:02}" for i in range(400)}
    lacking = [near(chance.choice(corners)) for _ in range(300)] + [next(iter(known))]
    rows = [post(i, latitude=a, longitude=b, place_id=p) for i, ((a, b), p) in enumerate(known.items())]
    rows += [post(1000 + i, latitude=a, longitude=b, place_id=i % 2 * "" or None) for i, (a, b) in enumerate(lacking)]
    rows += [post(1, latitude=None, place_id=None), post(2, place_id=None, longitude=None)]
    filled = nearby.fill_missing_places(posts_df(spark, rows))
    assert filled.count() == len(rows)
    got = {r.post_id: r for r in filled.where("place_filled").collect()}
    assert len(got) == len(lacking)
    for i, point in enumerate(lacking):
        best = min((round(kilometres(point, k) * 1e6), p) for k, p in known.items())
        expected = best[1] if best[0] <= 1e6 else None
        assert got[1000 + i].place_id == expected
        if expected:
            assert abs(got[1000 + i].distance_km - best[0] / 1e6) < 1e-6
    assert got[1000 + len(lacking) - 1].distance_km == 0


def test_a_location_has_the_place_of_most_posts(spark):
    rows = [post(i, place_id=p) for i, p in enumerate(["b", "b", "c", "c", "a", "", None])]
    assert [tuple(r) for r in nearby.known_places(posts_df(spark, rows)).collect()] == [(1.0, 1.0, "b")]
    nothing = nearby.fill_missing_places(posts_df(spark, []))
    assert nothing.count() == 0


def test_tiles_add_up(spark):
    chance = random.Random(6)
    rows = [
        post(i, latitude=chance.uniform(-90, 90), longitude=chance.choice([-180.0, 180.0, chance.uniform(-180, 180)]), views=i % 7)
        for i in range(300)
    ]
    rows += [post(None, latitude=10.0, longitude=10.0, views=None), post(400, latitude=None)]
    found = tiles.map_tiles(posts_df(spark, rows), max_zoom=6).collect()
    by_tile = {(r.zoom, r.x, r.y): r.n_posts for r in found}
    for zoom in range(7):
        assert sum(n for (z, _, _), n in by_tile.items() if z == zoom) == 301
    for (zoom, x, y), n in by_tile.items():
        below = [by_tile.get((zoom + 1, 2 * x + i, 2 * y + j), 0) for i in (0, 1) for j in (0, 1)]
        assert zoom == 6 or sum(below) == n
    assert next(r.top_post_id for r in found if r.zoom == 0) == 6
