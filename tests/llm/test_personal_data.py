"""PII detection and masking tests. All values are synthetic or issuers' published test values."""

from __future__ import annotations

import re
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from milepost.llm.personal_data import (
    BASE_RECOGNIZERS,
    RECOGNIZERS,
    DEFAULT_THRESHOLD,
    find_personal_data,
    mask_personal_data,
    scan,
)
from milepost.llm.queries import personal_data_spans
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents

CARD = "4111 1111 1111 1111"
TEXT_FRAGMENTS = [
    *"a@.-_+ (9é\U0001f697",
    "1.2",
    "255.",
    "256",
    "0007",
    "b.org",
    "+1 555",
    CARD,
    " order ",
]


def digits(text: str) -> list[int]:
    return [int(char) for char in text if char in "0123456789"]


def passes_luhn_check(card_digits: list[int]) -> bool:
    weighted = (
        digit * (1 + index % 2) for index, digit in enumerate(reversed(card_digits))
    )
    return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 14 <= len(digits(text)) <= 19 and passes_luhn_check(digits(text)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 10 <= len(digits(text)) <= 15),
}


def scan_text(text: str, recognizers=RECOGNIZERS) -> dict:
    return scan(recognizers, DEFAULT_THRESHOLD, True, pa.array([text])).to_pylist()[0]


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_base_spans_match_reference_patterns(text):
    expected = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    actual = [
        (span["kind"], span["start"], span["end"])
        for span in scan_text(text, BASE_RECOGNIZERS)["spans"]
    ]
    assert actual == sorted(expected, key=lambda span: span[1])


@pytest.mark.parametrize(
    ("text", "masked"),
    [
        (f"pay {CARD}.", "pay <CARD>."),
        ("pay 4111 1111 1111 1112.", None),
        ("to GB82 WEST 1234 5698 7654 32 NOW", "to <IBAN> NOW"),
        ("to DE89370400440532013000", "to <IBAN>"),
        ("to DE88370400440532013000", None),
        ("SSN: 078-05-1120", "SSN: <SSN>"),
        ("part 078-05-1120", None),
        ("SSN: 000-05-1120", None),
        ("call (202) 555-0143", "call <LOCAL_PHONE>"),
        ("sizes 202 555 0143", None),
        ("at 2001:db8::ff00:42 since 12:30:45", "at <IPV6> since 12:30:45"),
        ("192.0.2.1@mail.example", "<EMAIL>"),
        ("a@b.example_c@d.example", "<EMAIL><EMAIL>"),
    ],
)
def test_masking_depends_on_checksums_and_context(text, masked):
    assert scan_text(text)["masked"] == masked


def test_context_adjusts_confidence_score():
    scores = [
        scan_text(f"{word} 192.0.2.1")["spans"][0]["score"]
        for word in ("version", "see", "server")
    ]
    assert scores == [0.5, 0.7, 1.0]


@pytest.mark.parametrize("run", ["a", "7", "7 ", "a.", "+7"])
def test_scans_long_repetitive_input_in_linear_time(run):
    assert scan_text(f"{run * 300_000}, me@mail.example 192.0.2.1")["masked"].endswith(
        ", <EMAIL> <IP>"
    )


def test_masking_changes_only_detected_spans(spark):
    docs_df = documents(
        spark, [(1, "\U0001f697 me@mail.example!"), *EDGE_CASE_DOCUMENTS]
    )
    masked_df = mask_personal_data(docs_df)
    assert masked_df.columns == docs_df.columns
    assert [row[:2] for row in masked_df.collect()] == [
        (1, "\U0001f697 <EMAIL>!"),
        *EDGE_CASE_DOCUMENTS,
    ]
    assert find_personal_data(documents(spark, [])).collect() == []


def test_query_uses_code_point_offsets_and_hashes_base_spans(spark, tmp_path):
    rows = [(1, "\U0001f697 +1 202 555 0143, ssn 078-05-1120"), (2, None)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(personal_data_spans(spark, str(tmp_path)).collect()) == [
        (1, 0, 0, 0, 1, sha256(b"phone:2:17").hexdigest(), "phone:2:17,ssn:23:34"),
        (2, 0, 0, 0, 0, sha256(b"").hexdigest(), ""),
    ]
