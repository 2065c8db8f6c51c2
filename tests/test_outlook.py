"""Check adjusted odds ratios against a dense reference fit, and forecasts on held-out days."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, datetime, timedelta
from statistics import fmean

import numpy as np
import pytest

from milepost.plans.insights.forecast import forecast_daily_accidents
from milepost.plans.insights.odds import adjusted_severity_odds
from tests.support import make_accident, read_rows, write_datasets


def test_odds_ratios_minimise_regularised_loss(spark, tmp_path):
    """Stops are confounded with the high-severity state; only junctions have a real effect."""
    rng = random.Random(1)
    rows = []
    design_matrix = []
    for n in range(1500):
        has_state = rng.random() < 0.5
        junction = rng.random() < 0.3
        stop = rng.random() < (0.8 if has_state else 0.1)
        is_severe = rng.random() < 0.1 + 0.4 * has_state + 0.3 * junction
        state = "AA" if has_state else None
        rows.append(
            make_accident(
                str(n),
                severity=2 + is_severe,
                state=state,
                stop=stop,
                junction=junction,
            )
        )
        design_matrix.append([1, stop, junction, has_state, not has_state])
    result = {
        row.factor: row
        for row in adjusted_severity_odds(
            spark, write_datasets(tmp_path, accidents=rows)
        ).collect()
    }

    design_matrix = np.array(design_matrix, float)
    is_severe = np.array([row["severity"] > 2 for row in rows])
    weights = np.zeros(5)
    for _ in range(20_000):
        errors = 1 / (1 + np.exp(-design_matrix @ weights)) - is_severe
        weights -= (errors @ design_matrix + weights * [0, 1, 1, 1, 1]) / 500
    odds_ratios = [result[name].odds_ratio for name in ("stop", "junction")]
    assert odds_ratios == pytest.approx(np.exp(weights[1:3]), rel=1e-3)
    assert 0.7 < odds_ratios[0] < 1.4 and odds_ratios[1] > 3
    assert len(result) == 24 and result["night"] == ("night", 0, 0, 1.0)
    assert result["wind_0"][1:] == pytest.approx((1500, is_severe.sum(), 1))


def test_odds_ratios_are_null_for_single_class_input(spark, tmp_path):
    result = adjusted_severity_odds(
        spark, write_datasets(tmp_path, accidents=[make_accident("a")])
    ).collect()
    assert [row.odds_ratio for row in result] == [None] * 24


def test_forecast_beats_seasonal_naive_baseline(spark, medium_data):
    result = forecast_daily_accidents(spark, medium_data).collect()
    rows_with_state = [
        row for row in read_rows(medium_data, "accidents") if row["state"] is not None
    ]
    daily_counts = Counter(
        (row["state"], row["start_time"].date()) for row in rows_with_state
    )
    first_day = max(day for _, day in daily_counts) - timedelta(27)
    assert len(result) == 28 * len(
        {state for state, day in daily_counts if day < first_day}
    )
    for row in result:
        baseline_day = first_day + timedelta(
            (row.forecast_date - first_day).days % 7 - 7
        )
        assert row[2:4] == (
            daily_counts[row.state, row.forecast_date],
            daily_counts[row.state, baseline_day],
        )
    mse = [
        fmean((row[column] - row.actual_count) ** 2 for row in result)
        for column in (3, 4)
    ]
    assert mse[1] <= 0.8 * mse[0]


def test_forecast_does_not_leak_future_data(spark, tmp_path):
    monday_rows = [
        make_accident(str(n), start_time=datetime(2021, 1, 4) + timedelta(7 * n))
        for n in range(60)
    ]
    future_rows = [
        make_accident("late", start_time=datetime(2022, 3, 1), state=state)
        for state in ("AA", "BB")
    ]
    data_dir = write_datasets(tmp_path, accidents=monday_rows * 10 + future_rows * 500)
    result = sorted(
        forecast_daily_accidents(
            spark, data_dir, first_day=date(2022, 2, 28), days=9
        ).collect()
    )
    assert [row.actual_count for row in result] == [0, 500, *[0] * 7]
    assert [row.forecast_count for row in result] == pytest.approx(
        [10, *[0] * 6, 10, 0], abs=1
    )
