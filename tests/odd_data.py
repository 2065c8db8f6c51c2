"""Extend the small test datasets with rows containing edge-case values.

All added rows are synthetic, and their text is intentionally malformed.
"""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from milepost.schema import (
    CATEGORICAL_COLUMNS,
    COLUMNS,
    BOOLEAN_COLUMNS,
    MEASURE_COLUMNS,
    TIMESTAMP_COLUMNS,
)
from tests.support import (
    START,
    make_accident,
    make_csv_record,
    make_raw_record,
    read_rows,
    write_datasets,
)

TEXTS = [None, "", " ", "a", "A", " a", "unknown", "\xe9", "é", "～", "\U0001f697"]
LONG_TEXTS = [
    'say "hi", ok',
    "two\nlines\r\nmore\r.",
    "ends in \\",
    '"',
    "a\0b",
    'x"y, ' * 9000,
]
STATES = [
    None,
    "",
    "AA",
    "aa",
    "01",
    " A",
    "A/",
    "%4",
    "\U0001f697\U0001f697",
    "ABC",
    "a'",
]
NUMBERS = [None, math.nan, -1.0, 0.0, 1.0, 3.0, 4.99, 5.0, 10.0, 25.0, 35.0, 640.5]

# Local times in New York's DST gap and overlap, year boundaries, and fractional seconds.
TIMESTAMPS = [
    datetime(2021, 3, 14, 2, 30),
    datetime(2021, 11, 7, 1, 30),
    datetime(2020, 12, 31, 23, 59, 59, 999_999),
    datetime(2021, 1, 1),
    START,
    START + timedelta(hours=1),
    START + timedelta(hours=2, microseconds=1),
]
COORDINATES = [
    (0.0, 0.0),
    (-0.001, -0.001),
    (90.0, 10.0),
    (89.9999, -170.0),
    (10.0, 180.0),
    (10.0, -179.999),
    (90.5, 0.0),
    (math.nan, 5.0),
    (5.0, math.inf),
]
TIMEZONES = [
    None,
    "",
    "UTC",
    "utc",
    "EST",
    "+02:00",
    "America/New_York",
    "Australia/Lord_Howe",
    "A/B",
]

RAW_TEXTS = [None, "", " \t", "N/A", " N/A", "n/A", "\xa0x　", "\x1fy\n", "​z"]
RAW_NUMBERS = [
    "1e1",
    ".5",
    "5.",
    "+3",
    "-90",
    "90.0001",
    "1d",
    "41,25",
    "NaN",
    "1e999",
    "١",
]
RAW_TIMESTAMPS = [
    "2021-03-14 02:30:00",
    "2020-02-29 23:59:59.999999999",
    "2021-02-29 00:00:00",
    "2021-01-01 24:00:00",
    "2021-01-01T00:00:00",
    "2021-01-01 00:00:00.",
    "2021-01-01",
]
RAW_CHOICES = {
    "severity": ["0", "+4", "02", "2.0", "high", "99999999999"],
    "start_time": RAW_TIMESTAMPS,
    "end_time": RAW_TIMESTAMPS,
    "start_lat": RAW_NUMBERS,
    "start_lng": RAW_NUMBERS,
    "pressure_in": RAW_NUMBERS,
    "description": LONG_TEXTS,
    "state": STATES,
    "bump": ["true", "FALSE", " True", "yes", "1"],
}


def write_edge_case_datasets(output_dir: Path, base_dir: str) -> str:
    rng = random.Random(7)
    edge_cases = {
        "accidents": [_make_edge_case_accident(rng, f"odd-{n}") for n in range(300)],
        "accidents_raw": _make_raw_records(rng),
        "accident_csv": _make_csv_records(rng),
        "accident_export": _make_export_rows(rng),
        "accident_feed": _messages(rng),
        "model_predictions": _make_predictions(rng),
    }
    return write_datasets(
        output_dir,
        **{n: rows + read_rows(base_dir, n) for n, rows in edge_cases.items()},
    )


def make_learnable_accidents(count: int) -> list[dict]:
    """Generate accidents that are severe if and only if at a junction, plus 10% edge-case rows."""
    rng = random.Random(12)
    junction_flags = [rng.random() < 0.3 for _ in range(count)]
    valid_rows = [
        make_accident(
            f"A-{n}",
            severity=3 if flag else 2,
            junction=flag,
            humidity_pct=rng.uniform(0, 100),
        )
        for n, flag in enumerate(junction_flags)
    ]
    return valid_rows + [
        _make_edge_case_accident(rng, f"odd-{n}") for n in range(count // 10)
    ]


def _make_edge_case_accident(rng: random.Random, id: str | None) -> dict:
    lat, lng = rng.choice(COORDINATES)
    overrides = {
        **{
            name: rng.choice(TEXTS)
            for name in (*CATEGORICAL_COLUMNS[1:], "street", "city", "county")
        },
        **{name: rng.choice(NUMBERS) for name in MEASURE_COLUMNS},
        **{
            name: rng.choice([None, True, False, False])
            for name in BOOLEAN_COLUMNS[:-1]
        },
        "severity": rng.choice([0, 1, 2, 2, 3, 3, 4, 9]),
        "start_time": rng.choice(TIMESTAMPS),
        "end_time": rng.choice([None, *TIMESTAMPS]),
        "description": rng.choice(TEXTS + LONG_TEXTS),
        "state": rng.choice(STATES),
        "country": rng.choice([None, "XX", "XX", "XXX"]),
        "timezone": rng.choice(TIMEZONES),
    }
    return make_accident(id, start_lat=lat, start_lng=lng, **overrides)


def _with_nulls(rng: random.Random, row: dict) -> dict:
    return row | dict.fromkeys(rng.sample(COLUMNS, 2))


def _make_raw_records(rng: random.Random) -> list[dict]:
    records = []
    for name, choices in RAW_CHOICES.items():
        for value in choices + RAW_TEXTS:
            line_no = 10_000 - 3 * len(records)
            id = rng.choice(
                [f"odd-{line_no}"] * 12 + ["twin", " twin ", "Twin", *RAW_TEXTS[:5]]
            )
            records.append(make_raw_record(line_no, id, **{name: value}))
    return records


def _make_csv_records(rng: random.Random) -> list[dict]:
    records = []
    for name, choices in RAW_CHOICES.items():
        for value in [text or "" for text in choices + RAW_TEXTS[:3]]:
            for field in (value, '"' + value.replace('"', '""') + '"'):
                line_no = 10_000 - 3 * len(records)
                id = rng.choice(
                    [f"odd-{line_no}"] * 12 + ["twin", '"twin"', " twin", "", '""']
                )
                records.append(make_csv_record(line_no, id, **{name: field}))
    valid_line = make_csv_record(0, "whole")["csv_text"]
    malformed = [
        "",
        '"',
        valid_line + ",",
        valid_line + "\n",
        valid_line[:-1],
        '"a"b' + valid_line,
    ]
    return records + [
        {"line_no": -n, "csv_text": text} for n, text in enumerate(malformed, 1)
    ]


def _make_export_rows(rng: random.Random) -> list[dict]:
    # Timestamps near the epoch, in summers when Moscow was UTC+4, and far out of range.
    epoch_millis = [None, 0, -1, 804_556_800_000, 1_341_100_800_123, 2**62, -(2**62)]
    rows = [
        _with_nulls(rng, _make_edge_case_accident(rng, f"odd-{rng.randrange(60)}"))
        | {name: rng.choice(epoch_millis) for name in TIMESTAMP_COLUMNS}
        for _ in range(150)
    ]
    return (
        rows
        + rows[:10]
        + [rows[0] | {"state": "NW", "weather_condition": "Hail"}] * 101
    )


def _messages(rng: random.Random) -> list[dict]:
    ids = [None, "", *["odd-1"] * 20, *(f"odd-{n}" for n in range(280, 320))]
    messages = [
        _with_nulls(rng, _make_edge_case_accident(rng, rng.choice(ids)))
        | {"message_id": message_id, "received_at": rng.choice(TIMESTAMPS)}
        for message_id in (*range(-150, 0), *range(5_000, 5_150))
    ]
    for message in messages[::2]:
        message["city"] = "Easton"
        message["start_time"] = START + timedelta(minutes=30 * rng.randrange(24))
    return messages + messages[:20] + messages[:1] * 50


def _make_predictions(rng: random.Random) -> list[dict]:
    return [
        {
            "row_no": -n,
            "model_name": rng.choice(["model1", "model2", "Model1", ""]),
            "label": rng.choice([None, math.nan, 0.0, 1.0, 2.5]),
            "prediction": rng.choice([None, math.nan, 0.0, 1.0, 7.0]),
        }
        for n in range(1, 120)
    ]
