"""Exact fixed-radius neighbour search in space and time, without enumerating all matching pairs.

Events have a unique ``id``, coordinates ``x``, ``y``, ``z`` and an integer time ``t``. Each event
is a *member* of one grid cell, and *probes* every cell that its search radius overlaps.

* In a sparse cell, probes are joined directly to the members.
* A cell with up to a few thousand members is a *block*. Each task compares it with a bounded batch
  of its probes in NumPy and emits only aggregates (see ``blocks``).
* A larger cell fully inside a probe's radius needs no comparisons. Two lookups in the cell's
  timeline give the number of members in the probe's time window, and the latest of them.
* A larger cell partly inside the radius is subdivided, and the same rules apply to its subcells.

A dense cluster at a single point therefore costs one sort, and a spread-out cluster needs
comparisons only along the boundary of each event's radius. Nothing is capped or sampled.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from milepost.functions.numbers import floor_div
from milepost.operators import blocks, running
from milepost.operators.blocks import AXES, EVENT_COLUMNS
from milepost.operators.columns import record
from milepost.operators.joins import join_skewed, without_keys
from milepost.scratch import materialize

# Maximum members per sparse cell, maximum members per block, and target probes per block task.
SPARSE_CELL_THRESHOLD = 64
BLOCK_MEMBERS = 8192
BLOCK_PROBES = 4096
SUBCELLS_PER_AXIS = 4

# The initial grid is coarse, so that an event probes 2.4 cells on average.
INITIAL_CELL_DISTANCE_FACTOR = 8
INITIAL_CELL_DURATION_FACTOR = 4


@dataclass(frozen=True)
class SearchRadius:
    """Maximum distance and time difference between neighbours, both inclusive."""

    distance: float
    duration: int

    def __post_init__(self):
        if self.distance <= 0 or self.duration <= 0:
            raise ValueError("A reach needs a positive distance and duration")

    @property
    def clique_side(self) -> float:
        """Side length of a cube whose diagonal equals ``distance``."""
        return self.distance / math.sqrt(len(AXES))


def find_earlier_neighbours(events: DataFrame, radius: SearchRadius) -> DataFrame:
    """Return one row for each event that has strictly earlier neighbours.

    The columns are the event's ``id``, the ``neighbours`` count, the most recent neighbour's id as
    ``latest_id`` (ties go to the smallest id), and the time ``gap`` since that neighbour.
    """
    compare_fn = partial(blocks.count_earlier, **asdict(radius))
    matches = _find_neighbour_groups(
        events, radius, compare_fn, simultaneous=False
    ).groupBy("id", "t")
    matches = matches.agg(
        F.sum("neighbours").alias("neighbours"), F.min("latest").alias("latest")
    )
    return matches.filter(col("neighbours") > 0).select(
        "id",
        "neighbours",
        col("latest.id").alias("latest_id"),
        (col("t") - col("latest.t")).alias("gap"),
    )


def clique_key(
    radius: SearchRadius, get_field: Callable[[str], Column] = col
) -> Column:
    """Return an event's cell key in a grid fine enough that all events in a cell are neighbours."""
    return _cell_key(
        floor_div(get_field("t"), radius.duration), radius.clique_side, get_field
    )


def build_clique_edges(events: DataFrame, radius: SearchRadius) -> DataFrame:
    """Build enough edges (``node``, ``other``) between cliques to connect all neighbours.

    One edge per group of earlier neighbours is sufficient, as its members are themselves connected.
    """
    compare_fn = partial(blocks.link_cliques, **asdict(radius), side=radius.clique_side)
    groups = _find_neighbour_groups(events, radius, compare_fn, simultaneous=True)
    return groups.filter(col("latest").isNotNull()).select(
        clique_key(radius).alias("node"),
        clique_key(radius, col("latest").getField).alias("other"),
    )


def _find_neighbour_groups(
    events: DataFrame,
    radius: SearchRadius,
    compare_fn: Callable[[pa.Table], pa.Table],
    simultaneous: bool,
) -> DataFrame:
    """Find groups of earlier neighbours for each event, with each group's ``latest`` member.

    Summing ``neighbours`` over an event's rows gives its neighbour count. With ``simultaneous``,
    an event with the same timestamp counts as earlier if its id is smaller.
    """
    side = radius.distance * INITIAL_CELL_DISTANCE_FACTOR
    period = radius.duration * INITIAL_CELL_DURATION_FACTOR
    members = events.select(
        *EVENT_COLUMNS, _cell_key(floor_div(col("t"), period), side).alias("cell")
    )
    probes = _build_initial_probes(events, radius, side, period)
    dense_cells = materialize(
        _compute_cell_bounds(members, "cell").filter(
            col("size") > SPARSE_CELL_THRESHOLD
        )
    )
    if dense_cells.isEmpty():
        return _filter_neighbour_pairs(
            probes.join(_select_join_candidates(members), "cell"), radius, simultaneous
        )
    sparse_members = _select_join_candidates(
        without_keys(members, dense_cells, ["cell"], "size")
    )
    groups = [
        _filter_neighbour_pairs(
            join_skewed(probes, sparse_members, ["cell"]), radius, simultaneous
        )
    ]

    # Each dense cell starts out as a single subcell.
    members, subcells = (
        df.withColumn("part", col("cell")) for df in (members, dense_cells)
    )
    while True:
        probes, members, probe_counts = _subdivide_cells(
            probes, members, subcells, radius
        )
        by_strategy = {
            strategy: (
                probes.filter(col("way") == strategy),
                members.filter(col("way") == strategy),
            )
            for (strategy,) in probe_counts.select("way").distinct().collect()
        }
        if "compare" in by_strategy:
            groups.append(
                _compare_blocks(*by_strategy["compare"], probe_counts, compare_fn)
            )
        if "look up" in by_strategy:
            groups.append(
                _sweep_timeline(
                    _build_timeline(*by_strategy["look up"], radius, simultaneous),
                    radius,
                )
            )
        if "divide" not in by_strategy:
            return reduce(DataFrame.unionByName, groups)
        side /= SUBCELLS_PER_AXIS
        probes, members = by_strategy["divide"]
        members = materialize(
            members.withColumn("part", _cell_key(col("cell.period"), side))
        )
        subcells = materialize(_compute_cell_bounds(members, "cell", "part"))


def _subdivide_cells(
    probes: DataFrame, members: DataFrame, subcells: DataFrame, radius: SearchRadius
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Assign members to their subcell, and probes to every subcell their radius overlaps.

    Returns the probes tagged with a search strategy in ``way``, the members with one row per
    strategy that needs them, and the probe ``count`` per ``cell`` and ``way``.
    """
    subcell_cols = [*EVENT_COLUMNS, col("part").alias("cell")]
    strategy = when(col("size") <= BLOCK_MEMBERS, "compare").when(
        _covers_box(radius), "look up"
    )
    overlapping = join_skewed(probes, subcells, ["cell"]).filter(
        _intersects_box(radius)
    )
    probes = materialize(
        overlapping.select(*subcell_cols, strategy.otherwise("divide").alias("way"))
    )
    probe_counts = materialize(probes.groupBy("cell", "way").count())
    return (
        probes,
        join_skewed(members.select(subcell_cols), probe_counts, ["cell"]),
        probe_counts,
    )


def _cell_key(
    period: Column, side: float, get_field: Callable[[str], Column] = col
) -> Column:
    return record(
        period=period, **{axis: floor(get_field(axis) / side) for axis in AXES}
    )


def _build_initial_probes(
    events: DataFrame, radius: SearchRadius, side: float, period: int
) -> DataFrame:
    t = col("t")
    cell_ranges = {
        "period": sequence(floor_div(t - radius.duration, period), floor_div(t, period))
    }
    for axis in AXES:
        low = col(axis) - radius.distance
        high = col(axis) + radius.distance
        cell_ranges[axis] = sequence(floor(low / side), floor(high / side))
    for name, indices in cell_ranges.items():
        events = events.withColumn(f"cell_{name}", explode(indices))
    cell = record(**{name: col(f"cell_{name}") for name in cell_ranges})
    return events.select(*EVENT_COLUMNS, cell.alias("cell"))


def _compute_cell_bounds(members: DataFrame, *keys: str) -> DataFrame:
    """Compute each cell's member count and its members' bounding box in space and time."""
    return members.groupBy(*keys).agg(
        count("*").alias("size"),
        *(F.min(name).alias(f"low_{name}") for name in (*AXES, "t")),
        *(F.max(name).alias(f"high_{name}") for name in (*AXES, "t")),
    )


def _bounding_box_columns() -> list[tuple[Column, Column, Column]]:
    return [(col(axis), col(f"low_{axis}"), col(f"high_{axis}")) for axis in AXES]


def _is_within_radius(radius: SearchRadius, offsets: Iterable[Column]) -> Column:
    return (
        reduce(operator.add, (offset * offset for offset in offsets))
        <= radius.distance**2
    )


def _intersects_box(radius: SearchRadius) -> Column:
    """Check whether the probe's radius intersects a cell's bounding box."""
    min_offsets = (
        greatest(low - coord, coord - high, lit(0.0))
        for coord, low, high in _bounding_box_columns()
    )
    overlaps_in_time = col("t").between(col("low_t"), col("high_t") + radius.duration)
    return overlaps_in_time & _is_within_radius(radius, min_offsets)


def _covers_box(radius: SearchRadius) -> Column:
    """Check whether an intersected box is fully inside the radius, with a diagonal at most as long.

    A box narrower than 1e-9 times the radius is treated as a point, so that subdivision terminates.
    """
    max_offsets = (
        greatest(coord - low, high - coord)
        for coord, low, high in _bounding_box_columns()
    )
    widths = [high - low for _, low, high in _bounding_box_columns()]
    is_point = greatest(*widths) < radius.distance * 1e-9
    return is_point | (
        _is_within_radius(radius, max_offsets) & _is_within_radius(radius, widths)
    )


def _latest_sort_key(get_field: Callable[[str], Column] = col) -> Column:
    """Pack an event into a struct that sorts by time descending, then by id ascending."""
    return record(
        age=-get_field("t"), **{name: get_field(name) for name in EVENT_COLUMNS}
    )


def _select_join_candidates(members: DataFrame) -> DataFrame:
    return members.select("cell", _latest_sort_key().alias("latest"))


def _filter_neighbour_pairs(
    pairs: DataFrame, radius: SearchRadius, simultaneous: bool
) -> DataFrame:
    candidate = col("latest")
    gap = col("t") - candidate["t"]
    is_earlier = gap.between(1, radius.duration)
    if simultaneous:
        is_earlier |= (gap == 0) & (candidate["id"] < col("id"))
    is_near = _is_within_radius(radius, (col(axis) - candidate[axis] for axis in AXES))
    return pairs.filter(is_earlier & is_near).select(
        *EVENT_COLUMNS, lit(1).alias("neighbours"), "latest"
    )


def _compare_blocks(
    probes: DataFrame,
    members: DataFrame,
    probe_counts: DataFrame,
    compare_fn: Callable[[pa.Table], pa.Table],
) -> DataFrame:
    """Apply ``compare_fn`` per block, salting probes and replicating members to limit its size."""
    num_salts = ceil(col("count") / BLOCK_PROBES)
    salt = pmod(xxhash64("id"), num_salts).alias("lane")
    all_salts = explode(sequence(lit(0), num_salts - 1))
    probes = join_skewed(probes, probe_counts, ["cell", "way"], size="count")
    probes = probes.select(*EVENT_COLUMNS, "cell", salt, lit(False).alias("is_member"))
    combined = probes.union(
        members.select(*EVENT_COLUMNS, "cell", all_salts, lit(True))
    )
    event_schema = probes.select(*EVENT_COLUMNS).schema.simpleString()
    matches = combined.groupBy("cell", "lane").applyInArrow(
        lambda block: compare_fn(block),
        f"probe {event_schema}, neighbours bigint, member {event_schema}",
    )
    latest = _latest_sort_key(col("member").getField)
    return matches.select("probe.*", "neighbours", latest.alias("latest"))


def _build_timeline(
    probes: DataFrame, members: DataFrame, radius: SearchRadius, simultaneous: bool
) -> DataFrame:
    """Union cell members with start and end markers for each covering probe's time window.

    ``sign`` is -1 for a window start, 1 for a window end and 0 for a member. On equal timestamps,
    entries flagged ``late`` sort last.
    """
    t = col("t")
    markers = array(
        record(at=t - radius.duration, late=False, sign=-1),
        record(at=t, late=simultaneous, sign=1),
    )
    member_entry = array(record(at=t, late=True, sign=0))
    return probes.select(*EVENT_COLUMNS, "cell", inline(markers)).unionByName(
        members.select(*EVENT_COLUMNS, "cell", inline(member_entry))
    )


def _sweep_timeline(timeline: DataFrame, radius: SearchRadius) -> DataFrame:
    """Emit signed running counts at each window's start and end, which sum to its member count."""
    sign = col("sign")
    cumulative = running.with_preceding_aggregates(
        timeline,
        ["cell"],
        ["at", "late", "id", sign.desc()],
        passed=running.total((sign == 0).cast("int")),
        latest=running.running_min(when(sign == 0, _latest_sort_key())),
    )
    in_window = (sign == 1) & (col("latest.t") >= col("t") - radius.duration)
    return cumulative.filter(sign != 0).select(
        *EVENT_COLUMNS,
        (sign * col("passed")).alias("neighbours"),
        when(in_window, col("latest")).alias("latest"),
    )
