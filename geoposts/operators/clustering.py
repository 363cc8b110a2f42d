"""Spatial clustering of post locations with k-means, and its quality.

Points are the **distinct** coordinate pairs, each represented by its most
viewed post (then the smallest post id).  k-means runs on raw degrees with
squared Euclidean distance, unweighted, with Spark's k-means|| start.

k-means|| sampling depends on how points are laid out in partitions, so a
seed alone does not make a fit reproducible.  Points are therefore
hash-partitioned by their coordinates into a number of partitions that follows
from the number of points, and sorted inside each before fitting: the same
points always give the same layout, whatever the input files or the cluster
look like.

Cluster numbers 0..c-1 follow ascending centre (latitude, longitude).  The
silhouette uses the identity mean_y |x - y|^2 = |x - m|^2 + var, so it needs
one small aggregate per cluster instead of all pairs of points.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoposts.functions.columns import validate_size

# Parts of a cluster that are ranked apart before its best points are.
HEAT_PARTS = 64
# Distinct points for each partition of the fit layout, and the least number of partitions.
POINTS_PER_PARTITION = 500_000
LEAST_FIT_PARTITIONS = 8
MAX_ITER = 20
TOLERANCE = 1e-4

POINT_COLUMNS = ["post_id", "views", "latitude", "longitude"]
CLUSTER_COLUMNS = POINT_COLUMNS + ["cluster", "center_lat", "center_lon"]


def distinct_points(posts: DataFrame) -> DataFrame:
    """One row per distinct located (latitude, longitude): its most viewed post."""
    located = posts.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    best = located.groupBy("latitude", "longitude").agg(
        F.max(F.struct(F.col("views"), (-F.col("post_id")).alias("neg_id"), F.col("post_id"))).alias("p")
    )
    return best.select(F.col("p.post_id").alias("post_id"), F.col("p.views").alias("views"), "latitude", "longitude")


def fit_partitions(n_points: int) -> int:
    """Partitions for a fit over so many distinct points, on any cluster."""
    return max(LEAST_FIT_PARTITIONS, -(-n_points // POINTS_PER_PARTITION))


def fit_layout(points: DataFrame) -> DataFrame:
    """Points with a reproducible partition layout and a feature vector, persisted."""
    partitions = fit_partitions(points.count())
    assembled = VectorAssembler(inputCols=["latitude", "longitude"], outputCol="features").transform(
        points.repartition(partitions, "latitude", "longitude").sortWithinPartitions("latitude", "longitude")
    )
    return assembled.persist()


def check_k(k: int) -> None:
    if isinstance(k, bool) or not isinstance(k, int) or k < 2:
        raise ValueError(f"k must be an integer >= 2, got {k!r}")


def fit_kmeans(features: DataFrame, k: int, seed: int = 42) -> KMeansModel:
    """Fit k-means on a ``features`` column (distributed, iterative)."""
    check_k(k)
    return KMeans(
        k=k, seed=seed, maxIter=MAX_ITER, tol=TOLERANCE, initMode="k-means||", featuresCol="features",
        predictionCol="_model_cluster",
    ).fit(features)


def ordered_centers(model: KMeansModel) -> list[tuple[int, float, float]]:
    """(model index, latitude, longitude) of each centre in cluster-number order."""
    centers = [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())]
    return sorted(centers, key=lambda t: (t[1], t[2]))


def assign(points: DataFrame, model: KMeansModel, keep: Sequence[str] = POINT_COLUMNS) -> DataFrame:
    """Each point (its ``keep`` columns) with its cluster number and centre.

    A point as near to several centres goes to the one with the lowest
    number.  The centres are k values from the model, written into the
    expression, so this is not a join.
    """
    order = ordered_centers(model)
    lats = F.array(*[F.lit(lat) for _, lat, _ in order])
    lons = F.array(*[F.lit(lon) for _, _, lon in order])
    away = F.array(*[(F.col("latitude") - lat) ** 2 + (F.col("longitude") - lon) ** 2 for _, lat, lon in order])
    placed = points.withColumn("_away", away).withColumn("_at", F.array_position("_away", F.array_min("_away")).cast("int"))
    cluster = F.col("_at") - 1
    return placed.select(
        *keep,
        cluster.alias("cluster"),
        F.get(lats, cluster).alias("center_lat"),
        F.get(lons, cluster).alias("center_lon"),
    )


def cluster_locations(posts: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """k-means over the distinct post locations: each point with its cluster and centre.

    The result is computed once and stored; what the fit cached is released.
    """
    from geoposts.operators.ranking import materialize

    check_k(k)
    features = fit_layout(distinct_points(posts))
    try:
        return materialize(assign(features, fit_kmeans(features, k, seed)))
    finally:
        features.unpersist()


def cluster_summary(clustered: DataFrame) -> DataFrame:
    """Centre and number of distinct locations of each cluster."""
    return (
        clustered.groupBy("cluster", "center_lat", "center_lon")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_locations"))
        .orderBy("cluster")
    )


def cluster_silhouette(clustered: DataFrame) -> DataFrame:
    """Mean silhouette (squared Euclidean) of a clustering, in one row with the cluster count.

    For a point x and a cluster C with mean m and population variances v,
    the mean squared distance from x to C's points is |x - m|^2 + v_lat + v_lon.
    ``a`` is that for the own cluster scaled by n / (n - 1) (the point itself
    excluded), ``b`` the smallest over the other clusters; a point alone in
    its cluster scores 0.  Null when fewer than two clusters hold points.

    The statistics are one row per cluster (at most k), gathered once and
    written into the per-point expression as constants, so scoring is plain
    arithmetic inside generated code: one pass, no pairs of points.
    """
    stats = (
        clustered.groupBy("cluster")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("latitude").alias("m_lat"),
            F.avg("longitude").alias("m_lon"),
            F.var_pop("latitude").alias("v_lat"),
            F.var_pop("longitude").alias("v_lon"),
        )
        .collect()
    )
    n_clusters = F.lit(len(stats)).cast("int").alias("n_clusters")
    if len(stats) < 2:
        return clustered.sparkSession.range(1).select(n_clusters, F.lit(None).cast("double").alias("silhouette"))
    lat, lon, own = F.col("latitude"), F.col("longitude"), F.col("cluster")

    def spread(c) -> Column:
        return (lat - F.lit(c.m_lat)) ** 2 + (lon - F.lit(c.m_lon)) ** 2 + F.lit(c.v_lat + c.v_lon)

    a_terms = [F.when(own == c.cluster, spread(c) * F.lit(c.n / (c.n - 1) if c.n > 1 else 0.0)) for c in stats]
    b_terms = [F.when(own != c.cluster, spread(c)) for c in stats]
    alone = F.coalesce(*[F.when(own == c.cluster, F.lit(c.n <= 1)) for c in stats])
    a, b = F.coalesce(*a_terms), F.least(*b_terms)
    score = F.when(alone, F.lit(0.0)).otherwise((b - a) / F.greatest(a, b))
    return clustered.select(score.alias("s")).agg(n_clusters, F.avg("s").alias("silhouette"))


def silhouette_sweep(
    posts: DataFrame, ks: Sequence[int] = (3, 5, 7, 10, 15, 35), seed: int = 42, parallel: int | None = None
) -> DataFrame:
    """Silhouette for each k over the same persisted points; no k is chosen.

    Each k is one distributed fit and one aggregate score.  The fits are
    independent, so they are submitted from ``parallel`` driver threads
    (default: one per k) and Spark runs their jobs side by side; each fit is
    seeded and sees the same persisted layout, so results do not depend on
    the interleaving.  The scores (one row per k) are gathered before the
    persisted points are released.
    """
    from concurrent.futures import ThreadPoolExecutor

    for k in ks:
        check_k(k)
    features = fit_layout(distinct_points(posts))

    def score(k: int) -> tuple[int, float | None]:
        model = fit_kmeans(features, k, seed)
        return k, cluster_silhouette(assign(features, model)).first()["silhouette"]

    try:
        with ThreadPoolExecutor(max_workers=parallel or max(len(ks), 1)) as pool:
            rows = list(pool.map(score, ks))
    finally:
        features.unpersist()
    return posts.sparkSession.createDataFrame(rows, "k int, silhouette double")


def heat_points(clustered: DataFrame, n: int = 100) -> DataFrame:
    """Each cluster's n most viewed points; the first n // 2 are flagged as markers.

    Points are ranked within parts of each cluster first, so a hub cluster
    never sorts in one task; its parts' best n are then ranked together.
    """
    from pyspark.sql import Window

    if isinstance(n, bool) or not isinstance(n, int) or n < 0:
        raise ValueError(f"n must be an integer >= 0, got {n!r}")
    order = [F.col("views").desc_nulls_last(), F.col("post_id").asc_nulls_last()]
    part = F.pmod(F.xxhash64("post_id"), F.lit(HEAT_PARTS))
    best = clustered.withColumn("rank", F.row_number().over(Window.partitionBy("cluster", part).orderBy(*order)))
    ranked = best.where(F.col("rank") <= n).withColumn(
        "rank", F.row_number().over(Window.partitionBy("cluster").orderBy(*order))
    )
    return ranked.where(F.col("rank") <= n).select(
        "cluster", "rank", "post_id", "views", "latitude", "longitude",
        (F.col("rank") <= F.lit(n // 2)).alias("is_marker"),
    )


def assign_points(points: DataFrame, model: KMeansModel) -> DataFrame:
    """Nearest fitted centre for any located rows (post_id, latitude, longitude)."""
    features = VectorAssembler(inputCols=["latitude", "longitude"], outputCol="features").transform(
        points.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    )
    return assign(features, model, ["post_id", "latitude", "longitude"]).select(
        "post_id", "latitude", "longitude", "cluster"
    )


def cluster_tag_profile(posts: DataFrame, k: int = 5, seed: int = 42, n: int = 20) -> DataFrame:
    """The ``n`` most used tags of each location cluster, with the cluster's centre.

    The clusters are those of ``cluster_locations``.  Every post with a
    location counts, placed by the fitted centres, so posts need no join with
    their locations.
    """
    from pyspark.sql import Window

    check_k(k)
    validate_size(n)
    features = fit_layout(distinct_points(posts))
    try:
        model = fit_kmeans(features, k, seed)
    finally:
        features.unpersist()
    centre = ["cluster", "center_lat", "center_lon"]
    located = posts.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    lists = assign(located, model, ["tags"]).groupBy(*centre, "tags").agg(F.count(F.lit(1)).alias("n"))
    uses = (
        lists.select(*centre, F.explode("tags").alias("tag"), "n")
        .where(F.col("tag").isNotNull())
        .groupBy(*centre, "tag")
        .agg(F.sum("n").alias("n_uses"))
    )
    # Each task keeps its best n tags of a cluster before they meet.
    order = Window.partitionBy("cluster").orderBy(F.desc("n_uses"), "tag")
    ranked = uses.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return ranked.select(*centre, "rank", "tag", "n_uses")
