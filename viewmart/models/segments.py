"""Segment devices by view count, distinct products and active days.

Runs k-means on the three log-transformed counts. Centroids are initialised from equal-frequency
bands of devices by views, a typical manual segmentation that every iteration then improves on.
Spark's KMeans does not accept initial centroids, and with random initialisation it may dedicate a
cluster to a single crawler.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log1p,
    log2,
    sequence,
    struct,
    when,
)

from viewmart.catalog import job
from viewmart.functions.times import utc_date
from viewmart.operators.counts import total
from viewmart.operators.ordered import BLOCK_COLUMN, with_preceding_sums
from viewmart.operators.timeline import device_views
from viewmart.sources.datasets import read_table
from viewmart.workspace import cached, materialize

FEATURE_COLUMNS = ("views", "products", "active_dates")

# Stop at the first iteration in which at most this fraction of devices changes cluster.
_CONVERGENCE_THRESHOLD = 0.01

Centroids = Sequence[Sequence[float]]


def build_device_features(views: DataFrame) -> DataFrame:
    """Count views, distinct products and distinct UTC dates per device in deduplicated `views`."""
    return views.groupBy("device_id").agg(
        count("*").alias("views"),
        count_distinct("product_id").alias("products"),
        count_distinct(utc_date()).alias("active_dates"),
    )


def segment(features: DataFrame, num_segments: int = 5) -> DataFrame:
    """Cluster devices and add a `segment` column, numbered from 0 in ascending order of views.

    Devices with identical features form one weighted point, so each iteration reads few rows.
    """
    features = materialize(features)
    points = features.groupBy(*FEATURE_COLUMNS).agg(count("*").alias("devices"))
    with cached(points):
        centroids = _fit_kmeans(
            points, _init_centroids(points, num_segments), num_segments
        )
    return features.withColumn(
        "segment", _nearest_centroid(sorted(centroids))["segment"]
    )


def _init_centroids(points: DataFrame, num_segments: int) -> Centroids:
    """Return the means of equal-frequency bands of devices by views. A point may span bands."""
    blocks = points.withColumn(BLOCK_COLUMN, floor(log2("views")))
    cumulative = with_preceding_sums(blocks, [], FEATURE_COLUMNS, before=col("devices"))
    band = col("band")
    band_size = col("all_devices") / num_segments
    overlap = least(col("before") + col("devices"), (band + 1) * band_size) - greatest(
        "before", band * band_size
    )
    bands = (
        cumulative.withColumn("all_devices", total(points, "devices"))
        .withColumn("band", explode(sequence(lit(0), lit(num_segments - 1))))
        .withColumn("devices", overlap)
        .filter(col("devices") > 0)
    )
    return sorted(
        row.centre for row in bands.groupBy("band").agg(_centroid()).collect()
    )


def _fit_kmeans(
    points: DataFrame, centroids: Centroids, num_segments: int
) -> Centroids:
    """Run Lloyd's algorithm and return centroids whose assignments have converged.

    Empty clusters are reseeded at the points with the highest weighted squared error.
    """
    previous_centroids: Centroids = []
    while centroids:
        clusters = _assign_clusters(points, centroids, previous_centroids)
        num_reassigned = sum(cluster.moved for cluster in clusters)
        total_devices = sum(cluster.devices for cluster in clusters)
        if num_reassigned <= _CONVERGENCE_THRESHOLD * total_devices:
            break
        outliers = sorted(
            (cluster.worst for cluster in clusters if cluster.points > 1), reverse=True
        )
        new_seeds = [
            outlier.point for outlier in outliers[: num_segments - len(clusters)]
        ]
        previous_centroids = [] if new_seeds else centroids
        centroids = [cluster.centre for cluster in clusters] + new_seeds
    return previous_centroids


def _assign_clusters(
    points: DataFrame, centroids: Centroids, previous_centroids: Centroids
) -> list[Row]:
    """Assign points to their nearest centroid and collect one row per non-empty cluster.

    Each row includes the updated centroid, the highest-cost point and the reassigned device count.
    """
    assigned = points.withColumns(
        {
            "now": _nearest_centroid(centroids),
            "before": _nearest_centroid(previous_centroids),
        }
    )
    is_reassigned = ~col("now.segment").eqNullSafe(col("before.segment"))
    cost_and_point = struct(
        (col("now.distance") * col("devices")).alias("cost"), _feature_vector()
    )
    clusters = assigned.groupBy("now.segment").agg(
        _centroid(),
        count("*").alias("points"),
        F.sum("devices").alias("devices"),
        F.sum(when(is_reassigned, col("devices")).otherwise(0)).alias("moved"),
        F.max(cost_and_point).alias("worst"),
    )
    return sorted(clusters.collect())


def _feature_vector() -> Column:
    return array(*map(log1p, FEATURE_COLUMNS)).alias("point")


def _centroid() -> Column:
    means = (
        F.sum(log1p(name) * col("devices")) / F.sum("devices")
        for name in FEATURE_COLUMNS
    )
    return array(*means).alias("centre")


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return a (distance, segment) struct for the nearest centroid, or null if there is none."""
    centroids_sql = f"from_json('{json.dumps(centroids)}', 'array<array<double>>')"
    distance_sql = " + ".join(
        f"pow(log1p({name}) - at[{i}], 2)" for i, name in enumerate(FEATURE_COLUMNS)
    )
    candidates_sql = f"transform({centroids_sql}, (at, n) -> struct({distance_sql} AS distance, n AS segment))"
    return array_min(expr(candidates_sql))


@job
def visitor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster devices into five segments by browsing behaviour."""
    return segment(
        build_device_features(device_views(read_table(spark, data_dir, "stored_views")))
    )
