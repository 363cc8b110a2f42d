"""Locals and visitors against a comparison of all posts of an owner with each other."""

import datetime as dt
import math
import random

from builders import post, posts_df
from geoposts.operators import visitors

START = dt.datetime(2020, 1, 1)


def metres(a: dict, b: dict) -> int:
    lat_a, lat_b = math.radians(a["latitude"]), math.radians(b["latitude"])
    along = math.sin(math.radians(b["longitude"] - a["longitude"]) / 2) ** 2 * math.cos(lat_a) * math.cos(lat_b)
    return round(2 * 6371000 * math.asin(min(1, math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + along))))


def expected(rows: list[dict]) -> dict[str, tuple]:
    used = [r for r in rows if None not in (r["owner"], r["date_taken"], r["latitude"], r["longitude"])]
    local = []
    for row in used:
        times = [o["date_taken"] for o in used if o["owner"] == row["owner"] and metres(row, o) <= 50_000]
        local.append(max(times) - min(times) >= dt.timedelta(days=30))
    residents = {r["owner"] for r, here in zip(used, local, strict=True) if here}
    places = {}
    for row, here in zip(used, local, strict=True):
        if row["place_id"] is not None:
            places.setdefault(row["place_id"], []).append((row["owner"], here, not here and row["owner"] in residents))
    return {
        place: (
            len(held),
            sum(here for _, here, _ in held),
            sum(visit for *_, visit in held),
            len({owner for owner, here, _ in held if here}),
            len({owner for owner, _, visit in held if visit}),
        )
        for place, held in places.items()
    }


def test_locals_match_brute_force(spark):
    """Most posts are by one owner, and many lie about 50 km from each other, at a pole or at the 180° meridian."""
    chance = random.Random(8)
    hubs = [(48.0, 11.0), (48.45, 11.0), (0.0, 179.9), (0.1, -179.8), (89.9, 0.0), (89.8, 170.0), (-33.0, 151.0)]
    rows = []
    for i in range(700):
        hub = chance.randrange(len(hubs))
        latitude, longitude = (c + chance.choice([0, 0, chance.uniform(-0.09, 0.09)]) for c in hubs[hub])
        taken = START + dt.timedelta(days=40 * hub + chance.uniform(0, 22))
        owner = "busy" if i % 3 else f"o{chance.randrange(40)}"
        place = chance.choice(["", None, f"p{hub}", f"p{hub}", f"q{hub}"])
        rows.append(post(i, owner=owner, latitude=latitude, longitude=longitude, place_id=place, date_taken=taken))
    rows += [post(900, owner=None), post(901, date_taken=None), post(902, latitude=None), rows[0]]
    found = {r.place_id: tuple(r)[1:] for r in visitors.locals_and_visitors(posts_df(spark, rows)).collect()}
    assert found == expected(rows)
    assert any(counts[2] for counts in found.values()) and any(counts[1] for counts in found.values())
    assert visitors.locals_and_visitors(posts_df(spark, [])).count() == 0
