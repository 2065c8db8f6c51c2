from __future__ import annotations

import math
from datetime import timedelta

from milepost.plans.quality import duplicates, gaps
from tests.support import START, make_accident, write_datasets


def test_duplicate_reports_reference_first_report(spark, tmp_path):
    placeholder_coords = {"start_lat": 0.0, "start_lng": 0.0}
    rows = [
        make_accident("b", source="sensor", severity=4),
        make_accident("a"),
        make_accident("c", source="sensor"),
        make_accident("later", start_time=START + timedelta(seconds=1)),
        make_accident("x", **placeholder_coords),
        make_accident("y", **placeholder_coords),
    ]
    data_dir = write_datasets(tmp_path, accidents=rows)
    assert sorted(duplicates.duplicate_reports(spark, data_dir).collect()) == [
        ("b", "sensor", 4, "a", "camera", 2, 3),
        ("c", "sensor", 2, "a", "camera", 2, 3),
    ]
    agreement_df = duplicates.source_severity_agreement(spark, data_dir)
    assert agreement_df.collect() == [("camera", "sensor", 1, 0.0, 2.0)]


def test_severity_agreement_compares_all_source_pairs(spark, tmp_path):
    severity_by_source = {"A": 2, "B": 3, "C": 3}
    rows = [
        make_accident(
            f"{id}{lat}",
            source=source,
            severity=severity_by_source[source],
            start_lat=lat,
        )
        for lat, ids in ((10.0, "xyz"), (20.0, "zyx"))
        for id, source in zip(ids, severity_by_source)
    ]
    agreement_df = duplicates.source_severity_agreement(
        spark, write_datasets(tmp_path, accidents=rows)
    )
    assert sorted(agreement_df.collect()) == [
        ("A", "B", 2, 0.0, 1.0),
        ("A", "C", 2, 0.0, 1.0),
        ("B", "C", 2, 100.0, 0.0),
    ]


def test_city_spellings_ignore_case_padding_and_unicode_form_but_not_accents_or_state(
    spark, tmp_path
):
    canonical = "Caf\xe9"
    variants = ["CAF\xc9", "Café", "\xa0caf\xe9 "]
    rows = [
        make_accident("a", city=name)
        for name in [canonical, canonical, "Cafe", *variants]
    ]
    rows.append(make_accident("b", city=variants[0], state="BB"))
    result_df = duplicates.city_spellings(
        spark, write_datasets(tmp_path, accidents=rows)
    )
    assert sorted(result_df.collect()) == [
        ("AA", name, 1, canonical) for name in variants
    ]


def test_weather_gaps_use_latest_station_reading_within_lookback(
    spark, tmp_path, many_tasks
):
    def make_reading(minutes, station="K1", **values):
        observed_at = START + timedelta(minutes=minutes)
        return make_accident(
            f"r{minutes}", airport_code=station, weather_timestamp=observed_at, **values
        )

    rows = [
        make_accident(
            "gap", airport_code="K1", humidity_pct=math.nan, visibility_mi=9.0
        ),
        make_reading(-181, pressure_in=29.0),
        make_reading(-180, temperature_f=50.0, humidity_pct=70.0),
        make_reading(-5, "K2", humidity_pct=10.0),
        make_reading(0, temperature_f=55.0, humidity_pct=math.nan, visibility_mi=1.0),
        make_reading(1, wind_speed_mph=7.0),
    ]
    result_df = gaps.fill_weather_gaps(spark, write_datasets(tmp_path, accidents=rows))
    assert sorted(result_df.filter("id = 'gap'").collect()) == [
        ("gap", "humidity_pct", 70.0, 180.0),
        ("gap", "temperature_f", 55.0, 0.0),
    ]
