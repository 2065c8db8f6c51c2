"""K-means clustering of accident locations into compact response zones.

The model is fitted on one weighted point per grid cell, so the training set is bounded by the
geographic extent. A pass over all accidents then checks convergence, and the grid is refined if
the zones haven't converged.
"""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, floor, get, lit

from milepost.functions import geo
from milepost.ml.layout import laid_out, task_count
from milepost.scratch import checkpoint, materialize
from milepost.sources.datasets import read_dataset

log = logging.getLogger(__name__)

AXES = ("x", "y", "z")
GRID_METRES = (20_000, 1_000, 50, 1, 1e-9)

# Zones have converged when recomputing the centroids would reduce the sum of squared distances
# by at most this relative tolerance, and the fraction of non-empty zones meets the minimum.
CONVERGENCE_TOLERANCE = 0.005
MIN_NONEMPTY_ZONE_RATIO = 0.9


def assign_zones(
    accidents: DataFrame, num_zones: int = 50, seed: int = 42
) -> DataFrame:
    """Return each geolocated accident's nearest ``zone`` and its centroid in ECEF metres."""
    coordinates = zip(geo.to_ecef("start_lat", "start_lng"), AXES)
    geolocated = accidents.filter(geo.has_valid_start_coordinates())
    points = geolocated.select(
        "id", *(metres.alias(axis) for metres, axis in coordinates)
    )

    kmeans = KMeans(
        k=num_zones, seed=seed, maxIter=100, weightCol="weight", predictionCol="zone"
    )
    # The default block solver fails when there are fewer distinct points than zones.
    kmeans.setSolver("row")
    # Fallback if no grid yields at least two cells: one zone centred on the only location.
    assignments = points.withColumns(
        {"zone": lit(0), **{f"centre_{a}": col(a) for a in AXES}}
    )
    converged = True
    for side in GRID_METRES:
        cells = materialize(_weighted_cells(points, side))
        cell_count = cells.count()
        if cell_count < 2:
            continue
        vectors = _with_vector(laid_out(cells, task_count(cell_count)))
        model = kmeans.fit(checkpoint(vectors), {kmeans.tol: side / 10})
        assignments = (
            model.transform(_with_vector(points))
            .drop("features")
            .withColumns(_centroid_columns(model))
        )
        if converged := _has_converged(assignments, num_zones):
            break
    if not converged:
        log.warning(
            "The zones haven't settled: some are unused, or their centres could be better"
        )
    return assignments.drop(*AXES)


def _weighted_cells(points: DataFrame, side: float) -> DataFrame:
    cells = points.groupBy(*(floor(col(axis) / side) for axis in AXES))
    means = cells.agg(
        count("*").alias("weight"), *(avg(axis).alias(axis) for axis in AXES)
    )
    return means.select("weight", *AXES)


def _with_vector(points: DataFrame) -> DataFrame:
    return points.withColumn("features", array_to_vector(array(*AXES)))


def _centroid_columns(model: KMeansModel) -> dict[str, Column]:
    by_axis = zip(*(centroid.tolist() for centroid in model.clusterCenters()))
    return {
        f"centre_{axis}": get(lit(list(coords)), "zone")
        for axis, coords in zip(AXES, by_axis)
    }


def _has_converged(assignments: DataFrame, num_zones: int) -> bool:
    offsets = [col(axis) - col(f"centre_{axis}") for axis in AXES]
    zone_stats = assignments.groupBy("zone").agg(
        F.sum(sum(offset * offset for offset in offsets)).alias("cost"),
        (count("*") * sum(avg(offset) ** 2 for offset in offsets)).alias("gain"),
    )
    num_nonempty, cost, gain = zone_stats.agg(
        count("*"), F.sum("cost"), F.sum("gain")
    ).first()
    return cost == 0 or (
        num_nonempty >= MIN_NONEMPTY_ZONE_RATIO * num_zones
        and gain <= CONVERGENCE_TOLERANCE * cost
    )


def response_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accidents into 50 zones, each with a centroid for siting emergency resources."""
    return assign_zones(read_dataset(spark, data_dir, "accidents"))
