from __future__ import annotations

import math
import sys
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, corr

from milepost.functions import geo, numbers, text, times
from tests.support import make_df, collect_rows


@pytest.fixture
def apply(spark):
    def apply_to_values(func, values, dtype="string"):
        df = make_df(spark, [(value,) for value in values], f"value {dtype}")
        return [
            row["out"]
            for row in collect_rows(df.select(func(F.col("value")).alias("out")))
        ]

    return apply_to_values


def test_whitespace_matches_python_isspace():
    assert set(text.WHITE_SPACE) == {
        chr(c) for c in range(sys.maxunicode) if chr(c).isspace()
    }


def test_clean_text_matches_null_markers_exactly(apply):
    values = [" a ", "\ta\n", "\xa0a b　", "", "  ", None, "N/A", " N/A", "n/A"]
    expected = ["a", "a", "a b", None, None, None, None, "N/A", "n/A"]
    assert apply(text.clean_text, values) == expected


def test_strict_flag_accepts_only_exact_boolean_literals(apply):
    values = ["True", "False", "true", "yes", "1", "", None]
    assert apply(text.strict_flag, values) == [
        True,
        False,
        None,
        None,
        None,
        None,
        None,
    ]


def test_sql_text_escapes_quotes_and_backslashes(spark):
    value = "it's a \\n \\' path"
    assert spark.sql(f"SELECT {text.sql_text(value)}").first()[0] == value


def test_percent_rounds_half_up(spark):
    pairs = [
        (part, total)
        for total in (1, 3, 8, 160, 800, 4000)
        for part in range(total + 1)
    ]
    pairs.append((10**13 + 1, 3 * 10**13))
    df = make_df(spark, [*pairs, (0, 0)], "part bigint, whole bigint")
    actual = [row[0] for row in df.select(numbers.percent(df.part, df.whole)).collect()]
    expected = [
        (Decimal(100 * k) / n).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for k, n in pairs
    ]
    assert actual == [*map(float, expected), None]


def test_bucketize_assigns_buckets_and_validates_labels(apply):
    values = [-1.0, 0.0, 4.99, 5.0, 15.0, 34.9, 35.0, math.nan, None]
    actual = apply(
        lambda col: numbers.bucketize(col, [5, 15, 25, 35]), values, "double"
    )
    assert actual == [1, 1, 1, 2, 3, 4, 5, 5, None]
    with pytest.raises(ValueError, match="one more label"):
        numbers.bucketize(F.col("value"), [1, 2], ["a", "b"])


def test_floor_div_is_exact_for_large_and_negative_numbers(apply):
    values = [-1001, -1000, -1, 0, 999, 2**62 + 1]
    actual = apply(lambda col: numbers.floor_div(col, 1000), values, "long")
    assert actual == [n // 1000 for n in values]


def test_deterministic_rand_is_uncorrelated_across_seeds(spark):
    samples_df = spark.range(20_000).select(
        *(
            numbers.deterministic_rand(F.col("id").cast("string"), seed).alias(
                f"d{seed}"
            )
            for seed in (17, 91)
        )
    )
    minimum, mean, maximum, correlation = samples_df.agg(
        F.min("d17"), avg("d17"), F.max("d17"), corr("d17", "d91")
    ).first()
    assert 0 <= minimum < maximum < 1
    assert mean == pytest.approx(0.5, abs=0.01)
    assert abs(correlation) < 0.03


def test_to_epoch_millis_uses_utc_offset_before_transition(apply):
    local_times = [
        datetime(2010, 3, 28, 2, 30),
        datetime(2010, 10, 31, 2, 30),
        datetime(2014, 10, 26, 1, 30),
        datetime(2021, 3, 14, 2, 30, 0, 999_999),
        datetime(1970, 1, 1, 2, 59, 59, 999_500),
    ]
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    zone = ZoneInfo(times.EXPORT_ZONE)
    expected = [
        (ts.replace(tzinfo=zone) - epoch) // timedelta(milliseconds=1)
        for ts in local_times
    ]
    actual = apply(
        lambda col: times.to_epoch_millis(col, zone.key),
        [*local_times, None],
        "timestamp_ntz",
    )
    assert actual == [*expected, None]


def test_from_epoch_millis_returns_utc_or_null_when_out_of_range(apply):
    expected = {
        1_454_911_200_000: datetime(2016, 2, 8, 6),
        1_615_689_000_000: datetime(2021, 3, 14, 2, 30),
        -1: datetime(1969, 12, 31, 23, 59, 59, 999_000),
        times.MIN_EPOCH_MILLIS: datetime.min,
        times.MAX_EPOCH_MILLIS: datetime.max.replace(microsecond=999_000),
        times.MIN_EPOCH_MILLIS - 1: None,
        times.MAX_EPOCH_MILLIS + 1: None,
        2**63 - 1: None,
    }
    assert apply(times.from_epoch_millis, expected, "long") == list(expected.values())


def test_hour_start_preserves_hour_in_session_timezone_dst_gap(apply):
    values = [datetime(2021, 3, 14, 2, 30), datetime(1969, 12, 31, 23, 1)]
    assert apply(times.hour_start, values, "timestamp_ntz") == [
        ts.replace(minute=0) for ts in values
    ]


def test_to_ecef_matches_reference_points(spark):
    coords_df = make_df(
        spark, [(0.0, 0.0), (90.0, 0.0), (0.0, 90.0)], "lat double, lng double"
    )
    expected = [(6378137, 0, 0), (0, 0, 6356752.3142), (0, 6378137, 0)]
    for row, point in zip(
        coords_df.select(geo.to_ecef("lat", "lng")).collect(), expected
    ):
        assert tuple(row) == pytest.approx(point, abs=1e-4)
