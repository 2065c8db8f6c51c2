"""Find connected components within groups using a pairwise predicate, without materializing pairs.

Each group is split into blocks of bounded size, and a task compares one or two blocks (a tile) at
a time. It skips pairs that are already connected and returns one edge per member.

The first pass connects nodes within each block, along with a few anchor nodes replicated to every
block of the group. This merges most of a near-duplicate group of any size into one core component
at linear cost. The second pass compares only non-core members against all the others, so no
connection is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    collect_set,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from milepost.llm.lookup import lookup_join
from milepost.llm.runtime import map_batches
from milepost.operators.columns import record
from milepost.operators.components import with_components
from milepost.scratch import materialize

NUM_ANCHORS = 16
EDGES_PER_BATCH = 2**21

# Takes the left and right row indices of candidate pairs and returns the indices of matching pairs.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


def find_spanning_edges(
    members: DataFrame,
    payloads: DataFrame,
    test_for: Callable[[pa.Array], PairPredicate],
) -> DataFrame:
    """Return edges (``node``, ``other``) with the same connectivity as testing all pairs per group.

    ``members`` has ``group``, ``node`` and ``load`` (the fraction of a block the node occupies).
    ``payloads`` maps each ``node`` to its ``payload``, from which ``test_for`` builds a predicate.
    """
    max_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    member_cols = [*members.columns, "payload", "is_divided"]

    def connect_members(assigned: DataFrame, load: float) -> DataFrame:
        rows = assigned.select(
            *member_cols, "known", "side", explode("tiles").alias("tile")
        )
        rows = rows.withColumn("tile", xxhash64("group", "tile"))
        partitioned = rows.repartition(min(ceil(load), max_partitions), "tile")
        sorted_rows = partitioned.sortWithinPartitions("tile", "side")
        schema = rows.drop("side", "tile").schema.toNullable().toDDL()
        return materialize(
            map_batches(sorted_rows, partial(_connect_tiles, test_for), schema)
        )

    sizes = members.groupBy("group").agg(
        count("*").alias("size"), F.sum("load").alias("total")
    )
    sizes = materialize(sizes.filter("size > 1"))
    total_load, multi_block_load = sizes.selectExpr(
        "sum(total)", "sum(if(total > 1, total, 0))"
    ).first()
    candidates = lookup_join(members, col("group"), sizes, "whole").filter(
        isnotnull("whole")
    )
    candidates = lookup_join(candidates, col("node"), payloads, "own").selectExpr(
        "*",
        "own.payload",
        "whole.size",
        "ceil(whole.total) blocks",
        "whole.total > 1 is_divided",
    )
    labeled = connect_members(_assign_blocks(candidates), total_load or 1)
    if multi_block_load:
        labeled = labeled.union(
            connect_members(
                _assign_block_pairs(labeled.filter("is_divided")), multi_block_load
            )
        )
    return labeled.filter("node != known").select("node", col("known").alias("other"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a ``component`` ID for each ``node`` in the materialized ``edges``.

    Signature bands produce largely the same edges, so each task first contracts as many as fit in
    memory. Only nodes with conflicting roots across tasks go through the iterative algorithm.
    """
    num_partitions = max(1, ceil(edges.count() / EDGES_PER_BATCH))
    contracted = map_batches(
        edges.coalesce(num_partitions), _contract_edges, "node long, root long"
    )
    root_aggs = (F.min("root").alias("root"), collect_set("root").alias("roots"))
    node_roots = materialize(
        contracted.groupBy("node").agg(*root_aggs).coalesce(num_partitions)
    )
    root_edges = (
        node_roots.filter(size("roots") > 1)
        .select("root", explode("roots"))
        .toDF("node", "other")
    )
    if root_edges.isEmpty():
        return node_roots.select("node", col("root").alias("component"))
    merged = with_components(
        node_roots.select("node", "root").toDF("member", "node"), root_edges
    )
    return merged.select(col("member").alias("node"), col("component").cast("long"))


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for first_batch in batches:
        edges = pa.Table.from_batches(
            [first_batch, *islice(batches, EDGES_PER_BATCH // len(first_batch))]
        )
        nodes, endpoints = np.unique(
            [column.to_numpy() for column in edges.columns], return_inverse=True
        )
        roots = _union_roots(np.arange(len(nodes)), *endpoints.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "root": nodes[roots]})


def _hash_bucket(salt: str, num_buckets_col: str) -> Column:
    return pmod(xxhash64(lit(salt), "group", "node"), num_buckets_col)


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Assign each member to a block, replicating anchors to every block of the group.

    Anchors sort first in every block so that all blocks pick the same root for the core component.
    """
    is_anchor = _hash_bucket("anchor", "size") < NUM_ANCHORS
    all_blocks = sequence(lit(0), col("blocks") - 1)
    return members.withColumns(
        {
            "known": col("node"),
            "side": when(is_anchor, -1 - col("node")).otherwise(col("node")),
            "tiles": when(is_anchor, all_blocks).otherwise(
                array(_hash_bucket("block", "blocks"))
            ),
        }
    )


def _assign_block_pairs(members: DataFrame) -> DataFrame:
    """Pair each non-core (loose) block with itself, all other loose blocks and all core blocks."""
    component_loads = members.groupBy("group", "known").agg(F.sum("load").alias("load"))
    layouts = component_loads.groupBy("group").agg(
        F.max(struct(F.round("load", 6), "known"))["known"].alias("core"),
        F.ceil(F.max("load")).alias("core_blocks"),
        F.ceil(F.sum("load") - F.max("load")).alias("loose_blocks"),
    )
    members = members.join(materialize(layouts.filter("loose_blocks > 0")), "group")

    loose_blocks = col("loose_blocks")
    side = col("side")
    is_loose = col("known") != col("core")
    core_block = loose_blocks + _hash_bucket("core", "core_blocks")
    block = when(is_loose, _hash_bucket("loose", "loose_blocks")).otherwise(core_block)
    num_paired_blocks = when(is_loose, loose_blocks + col("core_blocks")).otherwise(
        loose_blocks
    )
    tiles = transform(
        array_remove(sequence(lit(0), num_paired_blocks - 1), side),
        lambda other_block: record(
            low=least(side, other_block), high=greatest(side, other_block)
        ),
    )
    members = members.withColumns({"side": block, "is_divided": lit(False)})
    self_pair_cols = {"tiles": array(record(low=side, high=side)), "side": col("node")}
    self_paired = members.filter(is_loose).withColumns(self_pair_cols)
    return members.withColumn("tiles", tiles).union(self_paired)


def _connect_tiles(
    test_for: Callable[[pa.Array], PairPredicate], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield members with ``known`` updated to the first node they are connected to in their tile.

    Members of a multi-block group still need comparing against its other blocks, so they are all
    retained, along with their payloads.
    """
    for batch in _rebatch_by_tile(batches):
        tile, known, side = (
            batch[name].to_numpy() for name in ("tile", "known", "side")
        )
        roots = batch["node"].take(
            _find_roots(tile, known, side, test_for(batch["payload"]))
        )
        payload = pc.if_else(batch["is_divided"], batch["payload"], None)
        columns = dict(zip(batch.schema.names, batch.columns)) | {
            "known": roots,
            "payload": payload,
        }
        keep_mask = pc.or_(batch["is_divided"], pc.not_equal(roots, batch["known"]))
        yield pa.record_batch(columns).drop_columns(["side", "tile"]).filter(keep_mask)


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        tile = batch["tile"].to_numpy()
        last_tile_start = int(np.argmax(tile == tile[-1]))
        if last_tile_start:
            yield pa.concat_batches([*pending, batch[:last_tile_start]])
            pending = []
        pending.append(batch[last_tile_start:])
    if pending:
        yield pa.concat_batches(pending)


def _find_roots(
    tile: np.ndarray, known: np.ndarray, side: np.ndarray, predicate: PairPredicate
) -> np.ndarray:
    """Return, for each row, the index of the first row it is connected to in its tile.

    Rows with the same ``known`` start out connected, and rows with the same ``side`` are not
    compared. All tiles are scanned together: adjacent rows first, then rows at offset 2, and so on.
    """
    tile_index = np.cumsum(np.diff(tile, prepend=tile[0]) != 0)
    tile_end = np.searchsorted(tile_index, tile_index, side="right")
    labels = tile_index * len(tile) + np.unique(known, return_inverse=True)[1]
    _, first_rows, label_index = np.unique(
        labels, return_index=True, return_inverse=True
    )
    roots = first_rows[label_index]
    rows = np.arange(len(tile))
    for offset in range(1, (tile_end - rows).max()):
        rows = rows[rows + offset < tile_end[rows]]
        left = rows[
            (roots[rows] != roots[rows + offset]) & (side[rows] != side[rows + offset])
        ]
        if len(left):
            matched = left[predicate(left, left + offset)]
            roots = _union_roots(roots, matched, matched + offset)
    return roots


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    while (roots[left] != roots[right]).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
