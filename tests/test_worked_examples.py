"""Check queries on small inputs against hand-computed results."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import pytest
from milepost.plans.features import vocabulary
from milepost.plans.insights import estimates, places, risks, timing
from milepost.plans.publishing import dashboard
from tests.support import START, make_accident, make_message, write_datasets

NAN = math.nan
PREDICTIONS = [
    dict(zip(("row_no", "model_name", "label", "prediction"), row))
    for row in [
        (4, "model1", 1.0, 1.0),
        (3, "model1", 1.0, 1.0),
        (2, "model1", 1.0, 2.0),
        (1, "model1", 2.0, 2.0),
        (0, "model1", None, 2.0),
        *((n, "model2", 0.0, NAN) for n in range(10, 21)),
    ]
]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, accidents=(), **datasets) -> list[tuple]:
        data_dir = write_datasets(tmp_path, accidents=accidents, **datasets)
        return [tuple(row) for row in query(spark, data_dir).collect()]

    return run_query


def make_accidents(count: int, high: int = 0, **values) -> list[dict]:
    """Build ``count`` accidents, the first ``high`` of which are severe."""
    return [
        make_accident(f"{values}{n}", severity=3 if n < high else 2, **values)
        for n in range(count)
    ]


def cell_centre_coordinates(y: int, x: int) -> dict:
    return {"start_lat": (y + 0.5) / 64, "start_lng": (x + 0.5) / 64}


def test_category_drift(run):
    baseline_rows = make_accidents(3, state="AA") + make_accidents(1, state=None)
    feed = [
        make_message(1, "a", state="unknown"),
        *[make_message(2, "a", state="aa")] * 5,
    ]
    result = run(vocabulary.category_drift, baseline_rows, accident_feed=feed)
    assert {("state", 1, 1, 0.75), ("source", 0, 0, 0.0)} < {*result}


def test_data_dictionary(run):
    rows = [
        make_accident("a", street="", end_lat=NAN),
        make_accident("b", street=" ", end_lat=1.0),
        make_accident("c"),
    ]
    assert {
        ("severity", 3, "int", 0, 0, 0, 3),
        ("end_time", 5, "timestamp", 3, 0, 0, 0),
        ("end_lat", 8, "double", 1, 1, 0, 1),
        ("street", 12, "string", 1, 0, 1, 1),
    } < {*run(dashboard.data_dictionary, rows)}


def test_dashboard_preview(run):
    rows = [make_accident(f"r{n}") for n in range(12, 0, -1)]
    result = run(
        dashboard.dashboard_preview,
        [*rows, make_accident("z", start_time=START - timedelta(1))],
    )
    expected = "z r1 r10 r11 r12 r2 r3 r4 r5 r6".split()
    assert (
        sorted(row[:2] for row in result) == list(enumerate(expected, 1))
        and len(result[0]) == 47
    )


def test_severity_cube_distinguishes_nulls_from_totals(run):
    result = run(
        dashboard.severity_cube,
        make_accidents(2, high=1) + make_accidents(1, state=None),
    )
    assert len(result) == 12 and {
        ("all", None, None, None, 3, 33.33),
        ("state", None, None, None, 1, 0.0),
        ("weather_condition", None, None, None, 3, 33.33),
        ("state,start_year", "AA", 2022, None, 2, 50.0),
    } < {*result}


def test_approx_frequent_streets(run):
    rows = (
        make_accidents(1490, street="Elm")
        + make_accidents(9, street="")
        + make_accidents(1, street="elm")
        + make_accidents(900)
    )
    assert sorted(run(estimates.approx_frequent_streets, rows)) == [
        ("", 9),
        ("Elm", 1490),
    ]


def test_top_cities_per_state(run):
    rows = [make_accident(name, city=name) for name in "kjihgfedcbak"] + make_accidents(
        4, city=None
    )
    rows += make_accidents(1, state=None) + make_accidents(1, state="")
    assert sorted(run(places.top_cities_per_state, rows)) == [
        ("", 1, "Easton", 1, 100.0),
        ("AA", 1, "k", 2, 12.5),
        *(("AA", rank, name, 1, 6.25) for rank, name in enumerate("abcdefghi", 2)),
    ]


def test_high_risk_zones(run):
    rows = (
        make_accidents(1, 1, **cell_centre_coordinates(0, 0))
        + make_accidents(1, 1, **cell_centre_coordinates(-1, 5))
        + make_accidents(3, 1, **cell_centre_coordinates(9, 9))
    )
    rows += (
        make_accidents(9, 0, **cell_centre_coordinates(2, 2))
        + make_accidents(5, 5, start_lat=NAN)
        + make_accidents(5, 5, start_lng=181.0)
    )
    assert sorted(run(places.high_risk_zones, rows)) == [
        (1, 9, 9, 3, 1, 33.33),
        (2, -1, 5, 1, 1, 100.0),
        (3, 0, 0, 1, 1, 100.0),
    ]


def test_hotspot_regions_connect_diagonally_but_not_across_sparse_cells(run):
    cell_counts = {(-1, 1): 3, (0, 0): 4, (1, 0): 2, (2, 0): 3}
    rows = [
        row
        for cell, count in cell_counts.items()
        for row in make_accidents(count, **cell_centre_coordinates(*cell))
    ]
    assert sorted(run(places.hotspot_regions, rows)) == [
        (-1, 1, 3, -1, 1, 2, 7),
        (0, 0, 4, -1, 1, 2, 7),
        (2, 0, 3, 2, 0, 1, 3),
    ]


def test_wind_visibility_severity(run):
    readings = [(-1.0, None), (4.99, None), (5.0, 1.0), (NAN, 10.0), (None, 9.99)]
    rows = [
        row
        for w, v in readings
        for row in make_accidents(2, 1, wind_speed_mph=w, visibility_mi=v)
    ]
    result = run(risks.wind_visibility_severity, rows)
    assert sorted(result) == [
        (0, 4, 2, 50.0),
        (1, 0, 4, 50.0),
        (2, 2, 2, 50.0),
        (5, 5, 2, 50.0),
    ]


def test_road_feature_relative_risk(run):
    rows = (
        make_accidents(2, 1, stop=True)
        + make_accidents(8, 1)
        + make_accidents(5, 5, stop=None)
    )
    rows += (
        make_accidents(1, 1, stop=True, state="BB")
        + make_accidents(1, state="BB")
        + make_accidents(1, stop=True, state=None)
    )
    assert sorted(run(risks.road_feature_relative_risk, rows)) == [
        ("AA", "stop", 2, 1, 8, 1, 4.0),
        ("BB", "stop", 1, 1, 1, 0, None),
    ]


def test_measure_correlations_handle_extreme_values(run):
    readings = [
        (1, 1.0, 3e-200),
        (2, 2.0, 1e-200),
        (3, 1e200, NAN),
        (4, math.inf, None),
    ]
    rows = [
        make_accident(
            str(n),
            severity=n,
            distance_mi=distance,
            humidity_pct=humidity,
            pressure_in=0.1,
        )
        for n, distance, humidity in readings
    ]
    result = {row[:2]: row[2:] for row in run(risks.measure_correlations, rows)}
    assert result["severity", "distance_mi"] == pytest.approx((3, math.sqrt(3) / 2))
    assert result["distance_mi", "humidity_pct"] == pytest.approx((2, -1))
    assert (result["severity", "pressure_in"], result["severity", "wind_chill_f"]) == (
        (4, None),
        (0, None),
    )


def test_category_severity_association(run):
    rows = (
        make_accidents(2, 2, stop=True, state=None)
        + make_accidents(1, stop=None, state="unknown")
        + make_accidents(1)
    )
    result = {row[0]: row[1:] for row in run(risks.category_severity_association, rows)}
    assert result["stop"] == pytest.approx((2, 4, 1))
    assert result["state"] == pytest.approx((2, 4 / 3, math.sqrt(1 / 3)))
    assert result["source"] == (1, 0, None)


def test_local_times_to_utc_across_dst_transitions(run):
    nonexistent_time = datetime(2021, 3, 14, 2, 30)
    ambiguous_time = datetime(2021, 11, 7, 1, 30)
    rows = [
        make_accident("a", start_time=nonexistent_time, timezone="US/Pacific"),
        make_accident("b", start_time=ambiguous_time, timezone="America/Chicago"),
        *(
            make_accident(f"c{zone}", timezone=zone)
            for zone in ("+02:00", None, "UTC", "us/pacific")
        ),
    ]
    assert [row[2:] for row in sorted(run(timing.local_times_to_utc, rows))] == [
        (datetime(2021, 3, 14, 10, 30), -8 * 3600),
        (datetime(2021, 11, 7, 6, 30), -5 * 3600),
        (None, None),
        (None, None),
        (START, 0),
        (None, None),
    ]


def test_hour_weekday_profile_preserves_hour_in_session_timezone_dst_gap(run):
    result = run(
        timing.hour_weekday_profile,
        make_accidents(3, 1, start_time=datetime(2021, 3, 14, 2, 30))
        + make_accidents(1),
    )
    assert sorted(row for row in result if row[2]) == [(2, 8, 1, 0.0), (7, 2, 3, 33.33)]
    assert len(result) == 168 and (1, 0, 0, None) in result


def test_monthly_state_trend_counts_empty_months_as_zero(run):
    daily_counts = {
        (2020, 1, 31): 1,
        (2020, 2, 29): 2,
        (2021, 1, 1): 4,
        (2022, 2, 1): 8,
    }
    rows = [
        row
        for day, count in daily_counts.items()
        for row in make_accidents(count, 1, start_time=datetime(*day))
    ]
    assert sorted(
        run(timing.monthly_state_trend, rows + make_accidents(1, state=None))
    ) == [
        ("AA", date(2020, 1, 1), 1, 100.0, 0, 1),
        ("AA", date(2020, 2, 1), 2, 50.0, 0, 3),
        ("AA", date(2021, 1, 1), 4, 25.0, 1, 6),
        ("AA", date(2022, 2, 1), 8, 12.5, 0, 8),
    ]


def test_daily_state_spikes_look_back_exactly_28_days(run):
    """29 January is exactly 3x the mean, so not a spike. A day later the 56 leave the window."""
    daily_counts = {1: 56, 29: 6, 30: 5, 31: 4}
    rows = [
        row
        for day, count in daily_counts.items()
        for row in make_accidents(count, 2, start_time=datetime(2021, 1, day))
    ]
    assert sorted(run(timing.daily_state_spikes, rows)) == [
        ("AA", date(2021, 1, 1), 56, 2, 0),
        ("AA", date(2021, 1, 30), 5, 2, 6),
    ]
