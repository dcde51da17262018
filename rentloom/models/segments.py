"""Market segmentation using k-means on rent, room counts and size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from rentloom.operators.scratch import materialize

CLUSTERING_FEATURES = ("ln(rent)", "beds_avg", "bath_avg", "ln(size_avg)")
_RANDOM_SEED = 7

FeatureVector = Sequence[float]


def segment_listings(latest_df: DataFrame, num_segments: int = 6) -> DataFrame:
    """Return the segment and centroid distance of each listing with no null features.

    Segments are numbered in ascending order of mean rent.
    """
    df = materialize(
        latest_df.select(
            "listing_id", "rent", "beds_avg", "bath_avg", "size_avg"
        ).dropna(),
        "model-rows",
    )
    if df.isEmpty():
        return df.selectExpr(
            "listing_id",
            "rent",
            "int(NULL) AS segment",
            "double(NULL) AS centre_distance",
        )

    points_df = df.select(
        "listing_id", "rent", _standardise_features(df).alias("point")
    )
    centroids, clusters = _fill_empty_clusters(
        points_df, _fit_k_means(points_df, num_segments), num_segments
    )

    by_rent = sorted(clusters, key=lambda cluster: (cluster.mean_rent, cluster.centre))
    segment = F.array_position(
        F.lit([cluster.seed for cluster in by_rent]),
        _nearest_centroid(centroids)["seed"],
    )
    squared_distances = F.array(
        *(_squared_distance(cluster.centre) for cluster in by_rent)
    )
    return (
        points_df.withColumn("segment", segment.cast("int"))
        .withColumn(
            "centre_distance", F.sqrt(F.element_at(squared_distances, F.col("segment")))
        )
        .drop("point")
    )


def _standardise_features(df: DataFrame) -> Column:
    """Return an array of the features scaled to zero mean and unit variance. Constant features become 0."""
    stats = [
        f"struct(avg({expr}), stddev_pop({expr}), min({expr}) < max({expr}))"
        for expr in CLUSTERING_FEATURES
    ]
    scaled_features = [
        (F.expr(expr) - mean) / stddev if has_variance else F.lit(0.0)
        for expr, (mean, stddev, has_variance) in zip(
            CLUSTERING_FEATURES, df.selectExpr(*stats).first()
        )
    ]
    return F.array(*scaled_features)


def _fit_k_means(points_df: DataFrame, k: int) -> list[FeatureVector]:
    origin = [0.0] * len(CLUSTERING_FEATURES)
    # MLlib can fail when all points are identical. After standardisation, such points are all at the origin.
    if points_df.filter(F.col("point") != F.lit(origin)).isEmpty():
        return [origin]
    features_df = points_df.select(array_to_vector(F.col("point")).alias("features"))
    model = KMeans(k=k, seed=_RANDOM_SEED, maxIter=40, tol=0.01).fit(features_df)
    return [centroid.tolist() for centroid in model.clusterCenters()]


def _fill_empty_clusters(
    points_df: DataFrame, centroids: list[FeatureVector], k: int
) -> tuple[list[FeatureVector], list[Row]]:
    """Return the final centroids and one summary row per non-empty cluster.

    K-means can leave a cluster empty. In that case, the point farthest from its centroid seeds a new cluster.
    """
    mean_point = F.array(
        *(F.avg(F.col("point")[i]) for i in range(len(CLUSTERING_FEATURES)))
    )
    while True:
        clusters = (
            points_df.select(
                "rent", "point", F.inline(F.array(_nearest_centroid(centroids)))
            )
            .groupBy("seed")
            .agg(
                F.avg("rent").alias("mean_rent"),
                mean_point.alias("centre"),
                F.max(F.struct("distance", "point")).alias("farthest"),
            )
            .collect()
        )
        farthest = max(cluster.farthest for cluster in clusters)
        if len(clusters) == k or farthest.distance == 0:
            return centroids, clusters
        non_empty_indices = sorted(cluster.seed for cluster in clusters)
        centroids = [*(centroids[i] for i in non_empty_indices), farthest.point]


def _nearest_centroid(centroids: Sequence[FeatureVector]) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and that centroid's index (``seed``)."""
    candidates = [
        F.struct(_squared_distance(centroid).alias("distance"), F.lit(i).alias("seed"))
        for i, centroid in enumerate(centroids)
    ]
    return F.array_min(F.array(*candidates))


def _squared_distance(centroid: FeatureVector) -> Column:
    return F.expr(
        " + ".join(
            f"pow(point[{i}] - ({value!r}D), 2)" for i, value in enumerate(centroid)
        )
    )
