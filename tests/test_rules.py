"""Hand-made cases for the rules that have an obvious but wrong Spark spelling."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import DAY, post, posts_df, raw_df, raw_record
from geoposts.operators import cleaning, clustering, geo, markers, overview, owners, ranking, tags, timeline
from geoposts.plans import load

AS_OF = "2024-01-01 00:00:00"


def test_ties_break_by_post_id(spark):
    df = posts_df(spark, [post(2, views=9), post(1, views=9)])
    rows = ranking.top_posts(df, 1, "any").collect()
    assert [r.post_id for r in rows] == [1]


def test_itinerary_keeps_latest_visit_and_numbers_oldest_first(spark):
    days = [DAY + dt.timedelta(days=i) for i in range(4)]
    spots = [(1.0, 1.0), (2.0, 2.0), (1.0, 1.0), (3.0, 3.0)]
    rows = [
        post(i + 1, owner="x", latitude=lat, longitude=lon, date_taken=d)
        for i, ((lat, lon), d) in enumerate(zip(spots, days))
    ]
    out = geo.owner_itineraries(posts_df(spark, rows), 1, 2).orderBy("stop").collect()
    assert [(r.stop, r.latitude, r.date_taken) for r in out] == [(1, 1.0, days[2]), (2, 3.0, days[3])]


def test_distinct_counts_include_null_and_empty_place(spark):
    df = posts_df(spark, [post(1, place_id="p"), post(2, place_id=""), post(3, place_id=None)])
    assert overview.dataset_summary(df).first().n_places == 3
    assert geo.place_bounds(df, None).count() == 2


def test_corners_run_max_max_to_min_max(spark):
    df = posts_df(spark, [post(1, latitude=1.0, longitude=2.0), post(2, latitude=3.0, longitude=5.0)])
    corners = geo.place_polygons(geo.place_bounds(df, 4)).orderBy("corner").collect()
    assert [(r.latitude, r.longitude) for r in corners] == [(3.0, 5.0), (3.0, 2.0), (1.0, 2.0), (1.0, 5.0)]


def test_media_modes(spark):
    rows = [post(1, views=9), post(2, views=8), post(3, views=7), post(4, views=1, media="video")]
    df = posts_df(spark, rows)
    each = ranking.top_posts(df, 2, "each").orderBy("media", "rank").collect()
    assert [r.views for r in each] == [9, 8, 1]
    assert [r.views for r in ranking.top_posts(df, 2, "any").orderBy("rank").collect()] == [9, 8]


def test_tag_means_are_means_of_list_means(spark):
    rows = [post(1, tags=["a"], views=10), post(2, tags=["a"], views=20), post(3, tags=["a", "b"], views=90)]
    df = posts_df(spark, rows)
    a = tags.tag_stats(df, None).where("tag = 'a'").first()
    assert (a.n_uses, a.mean_views, a.mean_views_per_post) == (3, 52.5, 40.0)
    assert [r.tag for r in tags.tag_stats(df, None, more_than=1).collect()] == ["a"]


def test_tags_compared_exactly(spark):
    df = posts_df(spark, [post(1, tags=["a", "a"]), post(2, tags=["A"]), post(3, tags=[])])
    got = {r.tag: r.n_uses for r in tags.tag_stats(df, None).collect()}
    assert got == {"a": 2, "A": 1}


def test_empty_months_are_zero(spark):
    march = dt.datetime(2019, 3, 5)
    df = posts_df(spark, [post(1, date_taken=march, views=10), post(2, date_taken=march, views=30)])
    rows = timeline.monthly_stats(df, 2019).collect()
    assert len(rows) == 12
    assert (rows[2].month_name, rows[2].n_posts, rows[2].mean_views) == ("March", 2, 20.0)
    assert all((r.n_posts, r.mean_views) == (0, 0.0) for i, r in enumerate(rows) if i != 2)
    assert [r.n_posts for r in timeline.monthly_stats(df, 1990).collect()] == [0] * 12


def test_recent_means_latest_posted(spark):
    old = [post(i, owner="x", date_posted=DAY) for i in range(50)]
    df = posts_df(spark, old + [post(99, owner="y", date_posted=DAY + dt.timedelta(days=1))])
    first = owners.recent_owners(df, 20).first()
    assert (first.owner_label, first.owner) == ("U1", "y")


def test_top_tagset_ties_go_to_smaller_list(spark):
    df = posts_df(spark, [post(1, tags=[]), post(2, tags=[]), post(3, tags=["a", "b"]), post(4, tags=["b", "a"])])
    row = owners.owner_top_tagset(df).first()
    assert (row.tags, row.n_uses) == ([], 2)
    tie = posts_df(spark, [post(1, tags=["b"]), post(2, tags=["a", "c"]), post(3, tags=["a"])])
    assert owners.owner_top_tagset(tie).first().tags == ["a"]


def test_comments_pruned_only_when_all_zero(spark):
    zero = raw_df(spark, [raw_record("1", comments="0"), raw_record("2", comments="0")])
    assert "comments" in cleaning.uninformative_columns(zero)
    with_null = raw_df(spark, [raw_record("1", comments="0"), raw_record("2", comments=None)])
    assert "comments" not in cleaning.uninformative_columns(with_null)


def test_media_status_pruned_when_one_value(spark):
    same = raw_df(spark, [raw_record("1", mediaStatus="ready"), raw_record("2", mediaStatus="ready")])
    assert "mediaStatus" in cleaning.uninformative_columns(same)
    mixed = raw_df(spark, [raw_record("1", mediaStatus="ready"), raw_record("2", mediaStatus=None)])
    assert "mediaStatus" not in cleaning.uninformative_columns(mixed)
    assert "id" not in cleaning.uninformative_columns(same)


def test_bad_values_become_null_or_defaults(spark):
    raw = raw_df(spark, [raw_record("7", views="x", tags=None, familyFlag=None, hasPeople=None, description=None)])
    row = cleaning.clean_posts(raw, AS_OF).first()
    assert (row.views, row.tags, row.family_flag, row.has_people) == (None, [], False, False)
    assert row.description == "No description"
    spaced = raw_df(spark, [raw_record("8", views=" 42", description="")])
    row = cleaning.clean_posts(spaced, AS_OF).first()
    assert (row.views, row.description) == (42, "")


def test_year_repair_precedes_parsing(spark):
    raw = raw_df(spark, [raw_record("1", dateTaken="1000-02-29 10:00:00", datePosted="2000-03-01 10:00:00")])
    row = cleaning.clean_posts(raw, AS_OF).first()
    assert row.date_taken == dt.datetime(2000, 2, 29, 10, 0)
    assert row.taken_year == 2000
    english = raw_df(spark, [raw_record("2", dateTaken="May 3, 0001 9:30:00 PM", datePosted=None)])
    assert cleaning.clean_posts(english, AS_OF).first().date_taken == dt.datetime(2001, 5, 3, 21, 30)


def test_date_checks_keep_equal_and_null(spark):
    rows = [
        raw_record("1", dateTaken="2020-01-01 10:00:00", datePosted="2020-01-01 10:00:00"),
        raw_record("2", dateTaken="2020-01-01 10:00:00", datePosted=None),
        raw_record("3", dateTaken="2020-01-01 10:00:00", datePosted="2020-01-01 09:59:59"),
        raw_record("4", dateTaken="2020-01-01 10:00:00", datePosted="2024-01-01 00:00:01"),
        raw_record("5", geoData=None),
    ]
    raw = raw_df(spark, rows)
    assert sorted(r.post_id for r in cleaning.clean_posts(raw, AS_OF).collect()) == [1, 2]
    reasons = {r.id: r.reason for r in cleaning.rejected_posts(raw, AS_OF).collect()}
    assert reasons == {"3": "posted_before_taken", "4": "posted_after_as_of", "5": "no_location"}


def test_parsing_ignores_session_time_zone(spark):
    raw = raw_df(spark, [raw_record("1", dateTaken="2019-03-31 02:30:00", datePosted="2019-03-31 02:30:00")])
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Rome")
    try:
        row = cleaning.clean_posts(raw, AS_OF).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row.date_taken == dt.datetime(2019, 3, 31, 2, 30)


def test_stored_table_reused_only_for_the_same_request(spark, scratch):
    source, stored = f"{scratch}/source", f"{scratch}/stored"
    raw_df(spark, [raw_record(str(i)) for i in range(1, 6)]).coalesce(1).write.json(source)
    assert load.prepare_posts(spark, source, stored, AS_OF, max_rows=2).count() == 2
    full = load.prepare_posts(spark, source, stored, AS_OF)
    assert full.count() == 5
    assert load.prepare_posts(spark, source, stored, AS_OF).inputFiles() == full.inputFiles()
    assert load.prepare_posts(spark, source, stored, AS_OF, refresh=True).inputFiles() != full.inputFiles()
    assert load.prepare_posts(spark, source, stored, "2019-01-01 00:00:00").count() == 0
    raw_df(spark, [raw_record("9")]).write.mode("append").json(source)
    assert load.prepare_posts(spark, source, stored, AS_OF).count() == 6
    with pytest.raises(ValueError, match="max_rows"):
        load.prepare_posts(spark, raw_df(spark, [raw_record("1")]), stored, AS_OF, max_rows=1)


def test_captions_keep_letters_and_digits(spark):
    df = posts_df(spark, [post(1, owner="é_x 1!", views=5)])
    row = markers.map_markers(ranking.top_posts(df, 10, "each"), "post").first()
    assert (row.label, row.color, row.caption) == ("Photo #1", "red", "photo by éx1 views: 5")


def test_sizes_are_checked(spark):
    df = posts_df(spark, [post(1)])
    assert ranking.top_posts(df, 0, "each").count() == 0
    with pytest.raises(ValueError):
        ranking.top_posts(df, -1, "each")
    with pytest.raises(ValueError):
        clustering.cluster_locations(df, 1)


def test_heat_point_markers_are_first_half(spark):
    pts = posts_df(spark, [post(i, latitude=float(i), longitude=0.0, views=i) for i in range(1, 4)])
    clustered = pts.select("post_id", "views", "latitude", "longitude", F.lit(0).alias("cluster"))
    for n, flagged in ((5, 2), (100, 3), (1, 0)):
        assert clustering.heat_points(clustered, n).where("is_marker").count() == flagged


def test_small_clusters_counted_by_distinct_location(spark):
    rows = [post(i, latitude=10.0, longitude=10.0) for i in range(100)]
    rows += [post(200, latitude=10.001, longitude=10.0), post(201, latitude=10.0, longitude=10.001)]
    rows += [post(300, latitude=50.0, longitude=50.0), post(301, latitude=50.001, longitude=50.0)]
    clustered = clustering.cluster_locations(posts_df(spark, rows), 2)
    sizes = sorted(r.n_locations for r in clustering.cluster_summary(clustered).collect())
    assert sizes == [2, 3]


def test_stop_caption_keeps_the_stored_time_in_every_zone(spark):
    taken = dt.datetime(2019, 3, 31, 2, 30)
    stops = geo.owner_itineraries(posts_df(spark, [post(1, date_taken=taken)]), 1, 1)
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Rome")
    try:
        assert "2019-03-31 02:30:00" in markers.map_markers(stops, "stop").first()["caption"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
