"""Test the warehouse table's layout, query plans and failure recovery."""

from __future__ import annotations

import math
import re

import pytest

from milepost.plans.warehouse import history
from milepost.plans.warehouse.corrections import upsert_messages
from tests.support import START, make_accident, make_message, write_datasets

STORED = [
    make_accident("a", state="AA", severity=1),
    make_accident("b", state="AA", severity=2),
    make_accident("c", state="B'"),
    make_accident("d", state="07"),
    make_accident("e", state=""),
    make_accident("f", state=None),
]
MESSAGES = [
    make_message(1, "c", state="AA"),
    make_message(2, "g", state="CC"),
    make_message(3, "a", severity=9),
]
MERGED = [("a", "AA"), ("b", "AA"), ("c", "AA"), ("d", "07"), ("g", "CC")]


def test_history_supports_point_in_time_snapshots(spark, workspace, tmp_path):
    noon, one_pm = (START.replace(hour=hour) for hour in (12, 13))
    shared_fields = {"end_lat": math.nan}
    feed = [
        make_message(1, "a", START, **shared_fields),
        *[make_message(3, "a", noon, severity=4, city=None, **shared_fields)] * 2,
        make_message(4, "a", noon, severity=3, city=None, **shared_fields),
        make_message(2, "b", one_pm),
        make_message(5, None),
    ]
    data_dir = write_datasets(
        tmp_path, accidents=[make_accident("a", **shared_fields)], accident_feed=feed
    )
    result_df = history.accident_revision_history(spark, data_dir, workspace)
    assert [row[:7] for row in sorted(result_df.collect())] == [
        ("a", 1, None, None, noon, False, []),
        ("a", 2, 3, noon, noon, False, ["severity", "city"]),
        ("a", 3, 4, noon, None, True, ["severity"]),
        ("b", 1, 2, one_pm, None, True, []),
    ]
    history_df = workspace.table(history.HISTORY_TABLE).read()
    for as_of, expected in {
        START: [("a", 2)],
        noon: [("a", 3)],
        "2030-01-01": [("a", 3), ("b", 2)],
    }.items():
        assert (
            sorted(
                history.snapshot_as_of(history_df, as_of)
                .select("id", "severity")
                .collect()
            )
            == expected
        )
