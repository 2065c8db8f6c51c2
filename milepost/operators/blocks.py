"""Compare probe events with member events in one small block, within a single task.

A block is an Arrow table of events flagged by ``is_member``. Both comparisons return the columns
``probe``, ``neighbours`` (a count) and ``member``. See ``proximity`` for how events are
partitioned into blocks.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

AXES = ("x", "y", "z")
EVENT_COLUMNS = ("id", *AXES, "t")

PROBE_BATCH_SIZE = 64


def count_earlier(block: pa.Table, distance: float, duration: int) -> pa.Table:
    """Return each probe that has strictly earlier neighbours, their count and the latest one."""
    probes, members = _split_probes_and_members(block)
    counts, latest_idx = np.zeros((2, len(probes)), np.int64)
    for batch, window, mask in _iter_neighbour_masks(
        probes, members, distance, duration, least_gap=1
    ):
        counts[batch] = np.count_nonzero(mask, axis=1)
        latest_idx[batch] = window.stop - 1 - mask[:, ::-1].argmax(axis=1)
    matched_idx = np.flatnonzero(counts)
    return _result(
        probes.take(matched_idx),
        counts[matched_idx],
        members.take(latest_idx[matched_idx]),
    )


def link_cliques(
    block: pa.Table, distance: float, duration: int, side: float
) -> pa.Table:
    """Return one representative probe-member edge per pair of cliques with neighbouring events.

    A clique is a grid cell that spans ``side`` on each spatial axis and ``duration`` in time.
    """
    probes, members = _split_probes_and_members(block)
    probe_cliques, member_cliques = (
        _first_index_per_clique(events, side, duration) for events in (probes, members)
    )
    edges = [np.empty(0, np.int64)]
    for batch, window, mask in _iter_neighbour_masks(
        probes, members, distance, duration, least_gap=0
    ):
        clique_order = member_cliques[window].argsort()
        cliques, starts = np.unique(
            member_cliques[window][clique_order], return_index=True
        )
        probe_idx, clique_idx = np.logical_or.reduceat(
            mask.T[clique_order], starts
        ).T.nonzero()
        edges.append(
            probe_cliques[batch][probe_idx] * len(members) + cliques[clique_idx]
        )
    probe_idx, member_idx = np.divmod(np.unique(np.concatenate(edges)), len(members))
    return _result(
        probes.take(probe_idx), np.ones_like(probe_idx), members.take(member_idx)
    )


def _split_probes_and_members(block: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Return the probes and the members, each sorted by time and then by descending id."""
    events = block.sort_by([("t", "ascending"), ("id", "descending")])
    is_member = events["is_member"]
    events = events.select(EVENT_COLUMNS)
    return events.filter(pc.invert(is_member)), events.filter(is_member)


def _iter_neighbour_masks(
    probes: pa.Table, members: pa.Table, distance: float, duration: int, least_gap: int
) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Yield slices for each probe batch and the members in its time window, with a neighbour mask."""
    probe_times = probes["t"].to_numpy()
    member_times = members["t"].to_numpy()
    starts = member_times.searchsorted(probe_times - duration)
    ends = member_times.searchsorted(probe_times - least_gap, "right")
    # Rewrite |p - m| <= d as p.m - m.m/2 >= (p.p - d*d)/2. A nearby origin preserves precision.
    origin = _to_coordinate_array(members.slice(0, 1))
    probe_coords = _to_coordinate_array(probes) - origin
    member_coords = _to_coordinate_array(members) - origin
    left = np.column_stack([probe_coords, np.ones(len(probe_coords))])
    right = np.column_stack([member_coords, (member_coords**2).sum(axis=1) / -2])
    thresholds = ((probe_coords**2).sum(axis=1) - distance**2) / 2
    for offset in range(0, len(probes), PROBE_BATCH_SIZE):
        batch = slice(offset, offset + PROBE_BATCH_SIZE)
        window = slice(starts[offset], ends[batch][-1])
        if window.start < window.stop:
            member_idx = np.arange(window.start, window.stop)
            in_window = (member_idx >= starts[batch, None]) & (
                member_idx < ends[batch, None]
            )
            yield batch, window, in_window & (
                left[batch] @ right[window].T >= thresholds[batch, None]
            )


def _first_index_per_clique(events: pa.Table, side: float, duration: int) -> np.ndarray:
    cells = np.column_stack(
        [
            np.floor(_to_coordinate_array(events) / side),
            events["t"].to_numpy() // duration,
        ]
    )
    _, first_idx, clique_idx = np.unique(
        cells, axis=0, return_index=True, return_inverse=True
    )
    return first_idx[clique_idx.ravel()]


def _to_coordinate_array(events: pa.Table) -> np.ndarray:
    return np.column_stack([events[axis].to_numpy() for axis in AXES])


def _result(
    probes: pa.Table, neighbour_counts: np.ndarray, members: pa.Table
) -> pa.Table:
    def as_struct(events: pa.Table) -> pa.ChunkedArray:
        return pc.make_struct(*events.columns, field_names=EVENT_COLUMNS)

    return pa.table(
        {
            "probe": as_struct(probes),
            "neighbours": neighbour_counts,
            "member": as_struct(members),
        }
    )
