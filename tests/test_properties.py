"""Random small tables checked against plain-Python versions of the rules."""

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from builders import DAY, post, posts_df
from geoposts.operators import geo, owners, tags

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

tag_text = st.sampled_from(["a", "A", "b", "b ", "c", None])
rows = st.lists(
    st.tuples(
        st.lists(tag_text, max_size=4),
        st.one_of(st.none(), st.integers(0, 50)),
        st.sampled_from(["x", "y", "Y"]),
        st.integers(0, 5),
        st.integers(0, 3),
        st.one_of(st.none(), st.integers(0, 6)),
    ),
    min_size=1,
    max_size=25,
)


def make(spark, data):
    out = []
    for i, (tl, views, owner, spot, lat, day) in enumerate(data):
        taken = None if day is None else DAY + dt.timedelta(days=day)
        out.append(post(i + 1, tags=tl, views=views, owner=owner, latitude=float(lat), longitude=float(spot),
                        date_taken=taken))
    return posts_df(spark, out)


def expected_tags(data):
    lists = defaultdict(list)
    for tl, views, *_ in data:
        lists[tuple(tl)].append(views)
    acc = defaultdict(lambda: [0, [], 0.0, 0])
    for tl, vs in lists.items():
        known = [v for v in vs if v is not None]
        m = sum(known) / len(known) if known else None
        for t in tl:
            if t is None:
                continue
            a = acc[t]
            a[0] += len(vs)
            if m is not None:
                a[1].append(m)
                a[2] += len(vs) * m
                a[3] += len(vs)
    return {
        t: (n, sum(ms) / len(ms) if ms else None, s / w if w else None) for t, (n, ms, s, w) in acc.items()
    }


def close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and abs(a - b) < 1e-9)


@SETTINGS
@given(rows)
def test_tag_stats_match_definition(spark, data):
    got = {r.tag: (r.n_uses, r.mean_views, r.mean_views_per_post) for r in tags.tag_stats(make(spark, data), None).collect()}
    want = expected_tags(data)
    assert set(got) == set(want)
    for t, (n, m, w) in want.items():
        assert got[t][0] == n and close(got[t][1], m) and close(got[t][2], w)


@SETTINGS
@given(rows, st.integers(1, 4))
def test_stops_match_definition(spark, data, n_stops):
    got = defaultdict(list)
    for r in geo.latest_stops(make(spark, data), n_stops).collect():
        got[r.owner].append((r.stop, r.post_id))
    by_owner = defaultdict(dict)
    for i, (_, _, owner, spot, lat, day) in enumerate(data):
        key = (float(lat), float(spot))
        taken = -1 if day is None else day
        best = by_owner[owner].get(key)
        if best is None or (taken, -(i + 1)) > best:
            by_owner[owner][key] = (taken, -(i + 1))
    for owner, spots in by_owner.items():
        visits = sorted(spots.values(), reverse=True)[:n_stops]
        want = [(len(visits) - j, -pid) for j, (_, pid) in enumerate(visits)]
        assert sorted(got[owner]) == sorted(want)


@SETTINGS
@given(rows)
def test_top_tagset_matches_definition(spark, data):
    got = {r.owner: (tuple(r.tags), r.n_uses) for r in owners.owner_top_tagset(make(spark, data)).collect()}
    counts = defaultdict(lambda: defaultdict(int))
    for tl, _, owner, *_ in data:
        counts[owner][tuple(tl)] += 1

    def order(t):
        # Element-wise, a null element first, a proper prefix first.
        return [(0, "") if x is None else (1, x) for x in t]

    for owner, lists in counts.items():
        top = max(lists.values())
        best = min((t for t, n in lists.items() if n == top), key=order)
        assert got[owner] == (best, top)
