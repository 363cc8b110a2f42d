"""Approximate reports stay within their stated bounds of the exact ones."""

from geoposts.operators import overview, tags
from geoposts.plans import queries


def test_frequent_tags_within_bounds(spark, data_root):
    posts = queries.posts(spark, f"{data_root}/sf0.01").repartition(8)
    exact = {r.tag: r.n_uses for r in tags.tag_stats(posts, None).collect()}
    total = sum(exact.values())
    est = {r.tag: r.n_uses_est for r in tags.approx_tag_uses(posts).collect()}
    for tag, n in exact.items():
        if n >= 0.001 * total:
            assert tag in est
        if n < 0.0005 * total:
            assert tag not in est
    for tag, n in est.items():
        assert abs(n - exact[tag]) <= 0.0005 * total


def test_heavy_hitters_with_a_small_budget(spark):
    # Many distinct made-up tags and a few frequent ones, spread over partitions.
    rows = [(["common"] if i % 3 == 0 else [f"rare{i}"],) for i in range(6000)]
    posts = spark.createDataFrame(rows, "tags array<string>").repartition(6)
    est = {r.tag: r.n_uses_est for r in tags.approx_tag_uses(posts, support=0.01, error=0.005).collect()}
    assert est == {"common": 2000}


def test_approximate_summary_close_to_exact(spark, data_root):
    posts = queries.posts(spark, f"{data_root}/sf0.01")
    exact = overview.dataset_summary(posts).first()
    approx = overview.dataset_summary(posts, approx=True).first()
    assert (approx.n_posts, approx.n_photos, approx.n_videos) == (exact.n_posts, exact.n_photos, exact.n_videos)
    for col in ("n_places", "n_owners"):
        assert abs(approx[col] - exact[col]) <= 0.05 * exact[col]
