"""Customer segmentation using k-means on recency, frequency and monetary value (RFM).

Centroids are initialized from equal-sized revenue bands rather than random points. No iteration increases
within-cluster variance, so the segments are never worse than those bands, and they do not depend on
input partitioning. Early iterations run on a bounded-size histogram, so only a few passes over the
full customer data are needed.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.scores import deviation
from tillhouse.operators.numbering import RangePartitionedRows
from tillhouse.reports.customers import customer_activity
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.scratch import ScratchDir

SEGMENTS = 5
# K-means has converged once at most this fraction of customers would be reassigned.
CONVERGENCE_TOLERANCE = 0.01
MAX_ITERATIONS = 200

_AXES = {"x": "recency_days", "y": "order_count", "z": "revenue"}
_DECIMAL_PLACES = 10
_DISTANCE_EPSILON = 1e-18
# Histogram grid, in standard deviations: 33 cells along each axis.
_GRID_EDGE = 4.0
_CELL_WIDTH = 0.25

Point = Sequence[float]


def _standardize(activity: DataFrame) -> DataFrame:
    log_features = {axis: F.log1p(measure) for axis, measure in _AXES.items()}
    moments = activity.agg(
        *(
            F.array(F.avg(feature), deviation(feature))
            for feature in log_features.values()
        )
    ).first()
    coordinates = {
        axis: (
            (feature - round(mean, _DECIMAL_PLACES))
            / float(f"{std:.{_DECIMAL_PLACES}g}")
            if std
            else F.lit(0.0)
        )
        for (axis, feature), (mean, std) in zip(log_features.items(), moments)
    }
    return activity.withColumns(coordinates)


def _squared_distances(centroids: Sequence[Point]) -> Column:
    """Return an array of squared Euclidean distances, one per centroid."""
    deltas = (
        [f"({axis} - {coord!r}D)" for axis, coord in zip(_AXES, centroid)]
        for centroid in centroids
    )
    return F.array(
        *(
            F.expr(" + ".join(f"{delta} * {delta}" for delta in axis_deltas))
            for axis_deltas in deltas
        )
    )


def _nearest_centroid(centroids: Sequence[Point]) -> Column:
    distances = _squared_distances(centroids)
    return F.array_position(distances, F.array_min(distances)).cast("int")


def _centroid() -> Column:
    return F.array(*(F.round(F.avg(axis), _DECIMAL_PLACES) for axis in _AXES)).alias(
        "centre"
    )


def _initialize_centroids(
    points: DataFrame, num_customers: int, num_segments: int
) -> list[Point]:
    """Compute initial centroids by running weighted k-means on histogram cells, seeded from revenue bands."""
    band = F.expr(f"(place - 1) * {num_segments} DIV {num_customers}").alias("band")
    bins = [
        F.floor(
            F.greatest(F.least(axis, F.lit(_GRID_EDGE)), F.lit(-_GRID_EDGE))
            / _CELL_WIDTH
        )
        for axis in _AXES
    ]
    with ScratchDir(points.sparkSession) as scratch:
        ranked = RangePartitionedRows(
            points, [], ["revenue", "customer_id"], scratch
        ).with_running_sums(place=F.lit(1))
        cells = sorted(
            ranked.groupBy(band, *bins)
            .agg(_centroid(), F.count("*").alias("size"))
            .collect()
        )
    coords = np.array([cell.centre for cell in cells])
    weights = np.array([cell.size for cell in cells])
    labels = np.array([cell.band for cell in cells])
    for _ in range(MAX_ITERATIONS):
        centroids = np.array(
            [
                np.average(coords[labels == i], 0, weights[labels == i])
                for i in np.unique(labels)
            ]
        )
        prev_labels, labels = labels, np.linalg.norm(
            coords[:, None] - centroids, axis=2
        ).argmin(axis=1)
        if np.array_equal(prev_labels, labels):
            break
    return centroids.tolist()


def _farthest_point(points: DataFrame, centroids: Sequence[Point]) -> list[Point]:
    """Return the point farthest from its nearest centroid in a list, empty if every point matches a centroid."""
    distance = F.array_min(_squared_distances(centroids))
    farthest = points.filter(distance > _DISTANCE_EPSILON).orderBy(
        distance.desc(), "customer_id"
    )
    return [list(point) for point in farthest.select(*_AXES).take(1)]


def _fit_kmeans(
    points: DataFrame, num_customers: int, num_segments: int
) -> list[Point]:
    """Run k-means until the fraction of reassigned customers is within tolerance, and return the centroids."""
    centroids = _initialize_centroids(points, num_customers, num_segments)
    prev_centroids = None
    for _ in range(MAX_ITERATIONS):
        nearest = _nearest_centroid(centroids)
        num_reassigned = F.count_if(
            nearest != _nearest_centroid(prev_centroids or centroids)
        ).alias("moved")
        clusters = sorted(
            points.groupBy(nearest).agg(_centroid(), num_reassigned).collect()
        )
        if (
            prev_centroids
            and sum(cluster.moved for cluster in clusters)
            <= CONVERGENCE_TOLERANCE * num_customers
        ):
            return prev_centroids
        means = [cluster.centre for cluster in clusters]
        reseeded = _farthest_point(points, means) if len(means) < num_segments else []
        same_clusters = len(means) == len(centroids) and not reseeded
        centroids, prev_centroids = means + reseeded, (
            centroids if same_clusters else None
        )
    raise ArithmeticError(f"the segments did not settle in {MAX_ITERATIONS} passes")


def customer_segments(
    order_lines: DataFrame, products: DataFrame, num_segments: int = SEGMENTS
) -> DataFrame:
    """Return customer activity with a `segment` column, clustered on log-transformed, standardized RFM features."""
    activity, num_customers = customer_activity(order_lines, products)
    if not num_customers:
        return activity.withColumn("segment", F.lit(1))
    points = _standardize(activity)
    return points.select(
        *activity.columns,
        _nearest_centroid(_fit_kmeans(points, num_customers, num_segments)).alias(
            "segment"
        ),
    )


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and spend."""
    inputs = Inputs(spark, data_dir)
    return customer_segments(inputs.order_lines, inputs.product_master)
