"""Connected components by iterative graph contraction.

Each iteration splits the sorted edges into batches and labels each component within a batch with
its first node in a random order. Only nodes shared between batches leave edges for the next
iteration. When nearby nodes sort together, as in spatial data, two or three iterations suffice. At
worst the graph shrinks by a constant factor per iteration, regardless of path length; see
Boegeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline

from milepost.operators.columns import record
from milepost.scratch import materialize


def with_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add a ``component`` ID that two nodes share if and only if they are connected.

    ``nodes_df`` has one row per ``node``, which is a string, an integer or a struct of integers.
    ``edges_df`` has ``node`` and ``other`` columns. Edges are undirected and may be duplicated.
    """
    mappings = [nodes_df.withColumn("component", col("node").cast("string"))]
    edges_df = _symmetrize_edges(edges_df, "node", "other")
    while not edges_df.isEmpty():
        roots_df = materialize(
            _roots_by_batch(edges_df.orderBy("node", "other"), seed=len(mappings))
        )
        mappings.append(roots_df.groupBy("node").agg(F.min("root").alias("component")))
        edges_df = _symmetrize_edges(
            roots_df.join(mappings[-1], "node"), "root", "component"
        )

    # Compose the mappings in reverse, so each joins a smaller one and the nodes are joined once.
    result_df = mappings.pop()
    while mappings:
        lookup_df = result_df.select(
            col("node").alias("component"), col("component").alias("_final")
        )
        joined_df = mappings.pop().join(lookup_df, "component", "left")
        result_df = joined_df.withColumn("component", coalesce("_final", "component"))
    return result_df.select(*nodes_df.columns, "component")


def _symmetrize_edges(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return deduplicated edges in both directions, excluding self-loops."""
    src, dst = col(src_col), col(dst_col)
    directions = array(record(node=src, other=dst), record(node=dst, other=src))
    edges_df = (
        df.select(inline(directions)).where(col("node") != col("other")).distinct()
    )
    return materialize(
        edges_df.select(*(edges_df[name].cast("string") for name in edges_df.columns))
    )


def _roots_by_batch(edges_df: DataFrame, seed: int) -> DataFrame:
    """Find the component ``root`` of each ``node`` within each Arrow batch."""

    # Nested functions are pickled by value, so executors don't need the package installed.
    def find_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            nodes = pd.unique(batch.to_numpy().ravel())
            nodes = pd.Index(
                nodes[pd.util.hash_array(nodes, hash_key=f"{seed:016}").argsort()]
            )
            src = nodes.get_indexer(batch["node"])
            dst = nodes.get_indexer(batch["other"])
            root = np.arange(len(nodes))
            while (root[src] != root[dst]).any():
                np.minimum.at(
                    root,
                    np.maximum(root[src], root[dst]),
                    np.minimum(root[src], root[dst]),
                )
                while (root != root[root]).any():
                    root = root[root]
            yield pd.DataFrame({"node": nodes, "root": nodes[root]})

    return edges_df.mapInPandas(find_roots, "node string, root string")
