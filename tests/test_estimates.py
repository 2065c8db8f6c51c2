"""Test approximate aggregations against exact results."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right

import pytest

from milepost.plans.insights import estimates
from milepost.schema import MEASURE_COLUMNS
from tests.support import connect_duckdb, read_rows


@pytest.fixture(params=["odd_data", "medium_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_places_are_within_tolerance(spark, data):
    exact = connect_duckdb(data).sql("""
        SELECT state, year(start_time), count(*), count(DISTINCT (start_lat, start_lng)),
            count(DISTINCT (state, city, street)) FILTER (city IS NOT NULL AND street IS NOT NULL)
        FROM accidents WHERE state IS NOT NULL GROUP BY ROLLUP (state, year(start_time))
        """)
    expected = {row[:2]: row[2:] for row in exact.fetchall()}
    actual = {
        row[:2]: row[2:]
        for row in estimates.approx_distinct_places(spark, data).collect()
    }
    assert actual.keys() == expected.keys()
    for group_key, counts in expected.items():
        assert actual[group_key][0] == counts[0]
        assert actual[group_key] == pytest.approx(counts, rel=0.05, abs=3)


def test_approx_quantiles_are_within_rank_tolerance(spark, data):
    values_by_group = {}
    for row in read_rows(data, "accidents"):
        for name in MEASURE_COLUMNS:
            if row[name] is not None and math.isfinite(row[name]):
                values_by_group.setdefault((name, row["severity"]), []).append(
                    row[name]
                )
    actual = estimates.approx_measure_quantiles(spark, data).collect()
    assert len({row[:3] for row in actual}) == len(actual) == 5 * len(values_by_group)
    for measure, severity, probability, count, estimate in actual:
        values = sorted(values_by_group[measure, severity])
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        tolerance = 0.005 * count + 1
        assert count == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= probability * count <= max_rank + tolerance


def test_sampled_severity_rates_are_within_sampling_error(spark, data):
    exact = connect_duckdb(data).sql(
        "SELECT state, count(*), 100 * avg((severity >= 3)::INT) FROM accidents GROUP BY state"
    )
    expected = {state: stats for state, *stats in exact.fetchall() if state is not None}
    actual = estimates.sampled_severity_rates(spark, data).collect()
    assert {row.state for row in actual} >= {
        state for state, (n, _) in expected.items() if n >= 200
    }
    for state, sample_size, estimated_count, high_pct in actual:
        count, true_pct = expected[state]
        assert estimated_count == 10 * sample_size
        assert abs(sample_size - count / 10) <= 2 + 1.5 * math.sqrt(count)
        assert abs(high_pct - true_pct) <= 300 / math.sqrt(sample_size)
