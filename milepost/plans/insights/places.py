"""Spatial analyses: high-risk grid cells, hotspot regions, secondary accidents and chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, isnotnull, struct

from milepost.functions import geo, times
from milepost.functions.numbers import percent
from milepost.functions.severity import high_severity_pct
from milepost.operators import proximity
from milepost.operators.columns import record
from milepost.operators.components import with_components
from milepost.operators.counting import (
    count_by,
    severity_counts,
    top_n,
    top_n_per_group,
)
from milepost.operators.joins import join_skewed
from milepost.scratch import materialize
from milepost.sources.datasets import read_dataset

# Two accidents are considered related if they are within one kilometre and one hour of each other.
RELATED_ACCIDENT_RADIUS = proximity.SearchRadius(
    distance=geo.chord_length(1000), duration=times.HOUR
)

# (y, x) offsets to four of a cell's eight neighbours. The other four are covered by symmetry.
FORWARD_NEIGHBOURS = ((0, 1), (1, -1), (1, 0), (1, 1))


def count_by_grid_cell(accidents: DataFrame) -> DataFrame:
    """Compute ``accident_count`` and ``high_count`` per grid cell."""
    return severity_counts(
        accidents.filter(geo.has_valid_start_coordinates()),
        geo.grid_index(col("start_lat")).alias("cell_y"),
        geo.grid_index(col("start_lng")).alias("cell_x"),
    )


def to_events(accidents: DataFrame) -> DataFrame:
    """Convert accidents with valid coordinates to points in space and time."""
    coords = zip(geo.to_spherical_ecef("start_lat", "start_lng"), proximity.AXES)
    return accidents.filter(geo.has_valid_start_coordinates()).select(
        "id",
        "severity",
        *(coord.alias(axis) for coord, axis in coords),
        times.to_micros(col("start_time")).alias("t"),
    )


def top_cities_per_state(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return each state's top cities by accident count, with their percentage of its total."""
    accidents = read_dataset(spark, data_dir, "accidents").filter(isnotnull("state"))
    city_counts = count_by(accidents.filter(isnotnull("city")), "state", "city")
    order_by = [desc("accident_count"), "city"]
    top_cities = top_n_per_group(city_counts, ["state"], order_by, count, "city_rank")
    state_counts = accidents.groupBy("state").agg(F.count("*").alias("state_count"))
    state_pct = percent(col("accident_count"), col("state_count")).alias("state_pct")
    return top_cities.join(state_counts, "state").select(
        "state", "city_rank", *city_counts.columns[1:], state_pct
    )


def high_risk_zones(spark: SparkSession, data_dir: str, count: int = 100) -> DataFrame:
    """Return the top grid cells by severe accident count, as candidates for road improvements."""
    cells = count_by_grid_cell(read_dataset(spark, data_dir, "accidents")).filter(
        col("high_count") > 0
    )
    order_by = [desc("high_count"), desc("accident_count"), "cell_y", "cell_x"]
    return top_n(cells, order_by, count, "zone_rank").select("*", high_severity_pct())


def hotspot_regions(
    spark: SparkSession, data_dir: str, dense_from: int = 3
) -> DataFrame:
    """Assign each dense grid cell to a region: a connected component of adjacent dense cells.

    A region is identified by its first cell, ordered by row and then by column.
    """
    cells = count_by_grid_cell(read_dataset(spark, data_dir, "accidents"))
    dense_cells = materialize(
        cells.filter(col("accident_count") >= dense_from).select(
            record(y=col("cell_y"), x=col("cell_x")).alias("node"), "accident_count"
        )
    )
    neighbours = [
        record(y=col("node.y") + dy, x=col("node.x") + dx)
        for dy, dx in FORWARD_NEIGHBOURS
    ]
    edges = dense_cells.select("node", explode(array(*neighbours)).alias("other")).join(
        dense_cells.select(col("node").alias("other")), "other", "left_semi"
    )
    members = materialize(with_components(dense_cells, edges))
    regions = members.groupBy("component").agg(
        F.min("node").alias("first"),
        F.count("*").alias("region_cells"),
        F.sum("accident_count").alias("region_accidents"),
    )
    return join_skewed(members, regions, ["component"], size="region_cells").select(
        col("node.y").alias("cell_y"),
        col("node.x").alias("cell_x"),
        "accident_count",
        col("first.y").alias("region_y"),
        col("first.x").alias("region_x"),
        "region_cells",
        "region_accidents",
    )


def secondary_accidents(
    spark: SparkSession,
    data_dir: str,
    radius: proximity.SearchRadius = RELATED_ACCIDENT_RADIUS,
) -> DataFrame:
    """Find accidents with earlier ones within ``radius``, taking the latest as the primary."""
    events = materialize(
        to_events(read_dataset(spark, data_dir, "accidents")).drop("severity")
    )
    return proximity.find_earlier_neighbours(events, radius).select(
        "id",
        col("neighbours").alias("preceding_count"),
        col("latest_id").alias("primary_id"),
        (col("gap") / times.SECOND).alias("gap_seconds"),
    )


def accident_chains(
    spark: SparkSession,
    data_dir: str,
    radius: proximity.SearchRadius = RELATED_ACCIDENT_RADIUS,
) -> DataFrame:
    """Find accidents in chains: connected components of two or more accidents linked by ``radius``.

    A chain is identified by its earliest accident. Graph nodes are cliques, small cells in which
    all accidents are related, so a dense cluster at one location collapses to one node per hour.
    """
    events = materialize(to_events(read_dataset(spark, data_dir, "accidents")))
    keyed_events = events.withColumn("node", proximity.clique_key(radius))
    cliques = keyed_events.groupBy("node").agg(
        F.count("*").alias("size"),
        F.min(struct("t", "id")).alias("first"),
        F.max("severity").alias("severity"),
    )
    cliques = materialize(
        with_components(cliques, proximity.build_clique_edges(events, radius))
    )
    chains = cliques.groupBy("component").agg(
        F.min("first")["id"].alias("chain_id"),
        F.sum("size").alias("chain_size"),
        F.max("severity").alias("chain_severity"),
    )
    chains = materialize(chains.filter(col("chain_size") > 1))
    cliques = cliques.select("node", "size", "component")
    clique_chains = materialize(
        join_skewed(cliques, chains, ["component"], size="chain_size")
    )
    members = join_skewed(
        keyed_events.select("id", "node"), clique_chains, ["node"], size="size"
    )
    return members.select("id", "chain_id", "chain_size", "chain_severity")
