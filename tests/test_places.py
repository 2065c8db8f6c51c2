"""Check secondary accidents, chains and response zones against brute-force pairwise results."""

from __future__ import annotations

import math
import random
from datetime import timedelta

import numpy as np
import pytest

from milepost.operators import proximity
from milepost.plans.insights.places import accident_chains, secondary_accidents
from milepost.plans.insights.zones import response_zones
from tests.support import (
    START,
    make_accident,
    find_connected_components,
    read_rows,
    write_datasets,
)


@pytest.fixture(scope="module")
def crowds() -> list[dict]:
    """Return dense accident clusters of varied shapes, each far too large for one sparse cell."""
    rng = random.Random(8)

    def jitter(lat, lng, degrees):
        return lat + rng.uniform(-degrees, degrees), lng + rng.uniform(
            -degrees, degrees
        )

    events = [((0.0, 0.0), 0) for _ in range(150)]
    events += [((0.0, 0.0), 10 * rng.randrange(40)) for _ in range(300)]
    events += [(jitter(0.0, 0.009, 1e-5), rng.randrange(90)) for _ in range(150)]
    events += [(jitter(40.0, -80.0, 0.001), rng.uniform(0, 150)) for _ in range(300)]
    events += [(jitter(35.0, -90.0, 0.012), 5 * rng.randrange(30)) for _ in range(900)]
    events += [(jitter(30.0, -70.0, 0.05), rng.uniform(0, 600)) for _ in range(500)]
    events += [
        ((rng.uniform(89.99, 90), rng.uniform(-180, 180)), n) for n in range(120)
    ]
    events += [
        ((5.0, rng.choice([-1, 1]) * rng.uniform(179.99, 180)), 9 * n)
        for n in range(60)
    ]
    events += [
        ((math.nan, 0.0), 1),
        ((0.0, 360.0), 1),
        ((20.0, 20.0), 0),
        ((20.0, 20.0), 60),
    ]
    rng.shuffle(events)
    return [
        make_accident(
            f"A-{index}",
            start_lat=lat,
            start_lng=lng,
            start_time=START + timedelta(minutes=minutes),
            severity=rng.choice([1, 2, 2, 2, 3, 4]),
        )
        for index, ((lat, lng), minutes) in enumerate(events)
    ]


@pytest.fixture(params=[proximity.BLOCK_MEMBERS, 64])
def block_size(request, monkeypatch) -> None:
    """Vary the block size; small blocks exercise the code paths for much larger clusters."""
    monkeypatch.setattr(proximity, "BLOCK_MEMBERS", request.param)
    monkeypatch.setattr(proximity, "BLOCK_PROBES", 200)


def compare_all_pairs(
    accidents: list[dict],
) -> tuple[list[dict], np.ndarray, np.ndarray]:
    """Return rows with valid coordinates, a mask of pairs within 1 km, and time gaps in seconds."""
    rows = [
        row
        for row in accidents
        if abs(row["start_lat"]) <= 90 >= abs(row["start_lng"]) / 2
    ]
    lat, lng = (
        np.radians([[row[name]] for row in rows]) for name in ("start_lat", "start_lng")
    )
    sin_half_dlat = np.sin((lat - lat.T) / 2)
    sin_half_dlng = np.sin((lng - lng.T) / 2)
    half_chord = np.sqrt(
        sin_half_dlat**2 + np.cos(lat) * np.cos(lat.T) * sin_half_dlng**2
    )
    micros = np.array(
        [[(row["start_time"] - START) // timedelta(microseconds=1)] for row in rows]
    )
    is_nearby = 2 * 6_371_000 * np.arcsin(half_chord.clip(0, 1)) <= 1000
    return rows, is_nearby, (micros - micros.T) / 1e6


def test_secondary_accidents_in_dense_clusters(
    spark, tmp_path, crowds, block_size, many_tasks
):
    rows, is_nearby, gaps = compare_all_pairs(crowds)
    expected = set()
    for row, row_gaps, is_candidate in zip(
        rows, gaps, is_nearby & (gaps > 0) & (gaps <= 3600)
    ):
        if is_candidate.any():
            gap, primary_id = min(
                (row_gaps[n], rows[n]["id"]) for n in np.flatnonzero(is_candidate)
            )
            expected.add((row["id"], is_candidate.sum(), primary_id, gap))
    result_df = secondary_accidents(spark, write_datasets(tmp_path, accidents=crowds))
    assert sorted(result_df.collect()) == sorted(expected)


def test_accident_chains_in_dense_clusters(spark, tmp_path, crowds, block_size):
    rows, is_nearby, gaps = compare_all_pairs(crowds)
    expected = []
    for component in find_connected_components(
        range(len(rows)), np.argwhere(is_nearby & (abs(gaps) <= 3600)).tolist()
    ):
        members = [rows[index] for index in component]
        if len(members) > 1:
            _, first_id = min((row["start_time"], row["id"]) for row in members)
            max_severity = max(row["severity"] for row in members)
            expected += [
                (row["id"], first_id, len(members), max_severity) for row in members
            ]
    result_df = accident_chains(spark, write_datasets(tmp_path, accidents=crowds))
    assert sorted(result_df.collect()) == sorted(expected)


def to_ecef(row: dict) -> list[float]:
    lat = math.radians(row["start_lat"])
    lng = math.radians(row["start_lng"])
    radius = 6378137.0 / math.sqrt(1 - 0.0066943799901413165 * math.sin(lat) ** 2)
    z = radius * (1 - 0.0066943799901413165) * math.sin(lat)
    return [
        radius * math.cos(lat) * math.cos(lng),
        radius * math.cos(lat) * math.sin(lng),
        z,
    ]


@pytest.mark.parametrize("area", ["country", "one junction"])
def test_response_zones_converge_to_compact_nearest_centroid_clusters(
    spark, tmp_path, odd_data, area
):
    rng = random.Random(9)
    junction_rows = [
        make_accident(
            f"A-{n}", start_lat=rng.gauss(40, 1e-3), start_lng=rng.gauss(-80, 1e-3)
        )
        for n in range(600)
    ] + [make_accident(f"B-{n}") for n in range(300)]
    data_dir = (
        odd_data
        if area == "country"
        else write_datasets(tmp_path, accidents=junction_rows)
    )
    ecef_by_id = {
        row["id"]: to_ecef(row)
        for row in compare_all_pairs(read_rows(data_dir, "accidents"))[0]
    }

    result = response_zones(spark, data_dir).collect()
    assert sorted(row.id for row in result) == sorted(ecef_by_id)
    zones = np.array([row.zone for row in result])
    points = np.array([ecef_by_id[row.id] for row in result])
    centroids = np.array([row[2:] for row in result])
    assert 45 <= len(set(zones)) == len({row[1:] for row in result}) and set(
        zones
    ) <= set(range(50))

    assigned_sq_dists = ((points - centroids) ** 2).sum(axis=1)
    all_sq_dists = ((points[:, None] - np.unique(centroids, axis=0)) ** 2).sum(axis=2)
    assert assigned_sq_dists == pytest.approx(all_sq_dists.min(axis=1))
    recentred_cost = sum(
        points[zones == z].var(axis=0).sum() * (zones == z).sum() for z in set(zones)
    )
    assert 0.99 * assigned_sq_dists.sum() <= recentred_cost
    assert assigned_sq_dists.sum() <= points.var(axis=0).sum() * len(points) / 10


def test_response_zones_for_single_location(spark, tmp_path):
    data_dir = write_datasets(
        tmp_path, accidents=[make_accident("a"), make_accident("b")]
    )
    for row in response_zones(spark, data_dir).collect():
        assert row[2:] == pytest.approx(to_ecef(make_accident("a")))


def test_response_zones_log_non_convergence(spark, tmp_path, monkeypatch, caplog):
    monkeypatch.setattr("milepost.plans.insights.zones.GRID_METRES", (2_000_000,))
    rows = [make_accident(str(n), start_lat=float(n)) for n in range(60)]
    assert response_zones(spark, write_datasets(tmp_path, accidents=rows)).count() == 60
    assert "haven't settled" in caplog.text
