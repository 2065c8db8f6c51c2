"""Check that models are evaluated on held-out data."""

from __future__ import annotations

import csv
import math
from collections import Counter
from dataclasses import replace
from hashlib import md5
from statistics import median

import numpy as np
import pytest
from milepost.plans.training import forest, promotion
from milepost.schema import ACCIDENT_SCHEMA, FEED_SCHEMA, REQUIRED_COLUMNS
from milepost.scratch import checkpoint
from tests.support import (
    make_accident,
    make_df,
    to_local_path,
    make_message,
    read_rows,
    write_datasets,
)


def weighted_f1(pairs: list[tuple[float, float]]) -> float:
    actual = Counter(a for a, _ in pairs)
    predicted = Counter(p for _, p in pairs)
    true_positives = Counter(a for a, p in pairs if a == p)
    return sum(
        n * 2 * true_positives[c] / (n + predicted[c]) for c, n in actual.items()
    ) / len(pairs)


def f1_gain_over_baseline(rows: list) -> float:
    baseline_f1 = weighted_f1([(row.label, 1.0) for row in rows])
    return weighted_f1([(row.label, row.prediction) for row in rows]) - baseline_f1


def read_csv_rows(directory: str) -> list[dict]:
    return [
        row
        for file in to_local_path(directory).glob("*.csv")
        for row in csv.DictReader(file.open())
    ]


def test_retrained_model_is_promoted_only_if_better(spark, workspace):
    """Junctions predict higher severity only in the feed, so only the first retrain improves."""
    accidents = [make_accident(f"old{n}", junction=n % 2 > 0) for n in range(20)]
    table = workspace.table("training")
    table.store(
        make_df(spark, accidents, ACCIDENT_SCHEMA).select(*REQUIRED_COLUMNS, "junction")
    )
    feed = [
        make_message(n, f"new{n}", junction=n % 2 > 0, severity=2 + n % 2)
        for n in range(200)
    ]
    first_run = promotion.retrain(
        workspace, table.name, make_df(spark, feed * 2, FEED_SCHEMA)
    ).collect()
    holdout_ids = [
        row["id"]
        for row in feed
        if int(md5(row["id"].encode()).hexdigest()[:8], 16) % 100 >= 60
    ]
    assert sorted(row.id for row in first_run) == sorted(holdout_ids)
    assert {row[1:] for row in first_run} == {(1, 1, 1, True, 1), (2, 1, 2, True, 2)}

    second_run = promotion.retrain(
        workspace, table.name, make_df(spark, feed, FEED_SCHEMA)
    ).collect()
    assert {row[1:] for row in second_run} == {(1, 1, 1, False, 1), (2, 2, 2, False, 2)}
    registry_dir = to_local_path(workspace.path(promotion.REGISTRY_FOLDER))
    assert sorted(path.name for path in registry_dir.glob("in_use/*")) == ["1", "2"]
    assert (
        "Version 3 is not in use"
        in to_local_path(workspace.path("reports/retraining.txt")).read_text()
    )
    with pytest.raises(ValueError, match="severity"):
        promotion.retrain(
            workspace, table.read().drop("severity"), make_df(spark, feed, FEED_SCHEMA)
        )


def test_saved_model_scores_new_reports(spark, workspace, medium_data):
    result = forest.score_with_saved_model(spark, medium_data, workspace).collect()
    scorable_ids = {
        row["message_id"]
        for row in read_rows(medium_data, "accident_feed")
        if None not in (row["start_time"], row["start_lat"], row["start_lng"])
        and math.isfinite(row["start_lat"] + row["start_lng"])
    }
    assert sorted(row.message_id for row in result) == sorted(scorable_ids)
    for row in result:
        assert len(row.probabilities) == 4 and sum(row.probabilities) == pytest.approx(
            1
        )
        assert row.prediction == np.argmax(row.probabilities)
    assert f1_gain_over_baseline([row for row in result if row.label is not None]) > 0
    assert len(read_csv_rows(workspace.path("results/feed_predictions"))) == len(result)


def test_feature_importance_ranks_predictive_feature_first(spark, tmp_path):
    rows = [
        make_accident(
            str(n),
            severity=3 if n % 3 else 2,
            junction=n % 3 > 0,
            humidity_pct=n % 7 * 1.0,
        )
        for n in range(120)
    ]
    data_dir = write_datasets(tmp_path, accidents=rows)
    result = forest.forest_feature_importance(spark, data_dir).collect()
    assert (result[0].feature, result[0].position, result[0].importance_rank) == (
        "junction",
        33,
        1,
    )
    assert result == sorted(result, key=lambda row: (-row.importance, row.position))
    assert len(result) == 41 and result[0].importance + result[
        1
    ].importance == pytest.approx(1)


def test_backtest_predicts_latest_year(spark, workspace, tmp_path, medium_data):
    result = forest.backtest_latest_year(spark, medium_data, workspace).collect()
    latest_year_ids = [
        r["id"]
        for r in read_rows(medium_data, "accidents")
        if r["start_time"].year == 2023
    ]
    assert sorted(row.id for row in result) == sorted(latest_year_ids)
    assert f1_gain_over_baseline(result) >= -0.01
    assert (
        "Weighted F1: 0."
        in to_local_path(workspace.path("reports/backtest.txt")).read_text()
    )

    single_year_dir = write_datasets(tmp_path, accidents=[make_accident("a")])
    assert forest.backtest_latest_year(spark, single_year_dir).collect() == [
        ("a", 1.0, None)
    ]
