"""Detect and mask personal data (PII).

A regular expression finds candidate spans, a validator such as a checksum confirms them, and
context words raise or lower their scores. Offsets are in code points, and ends are exclusive.
"""

from __future__ import annotations

import ipaddress
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col

from milepost.llm.runtime import apply_text_udf, unique_column_name, struct_array

DEFAULT_THRESHOLD = 0.5
CONTEXT_CHARS = 40
SUPPORT, DOUBT = 0.35, -0.2

FINDINGS_SCHEMA = "spans array<struct<kind string, start long, end long, score double>>, masked string"
SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "score": pa.float64()}
)
WORD_PATTERN = regex.compile(r"\p{L}+")
NON_DIGIT_PATTERN = regex.compile(r"[^0-9]+")

# Context words that suggest a number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "build invoice isbn order serial sku tracking version".split()
)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    """Validate the ISO 13616 checksum (first four characters moved last, A-Z mapped to 10-35)."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def _is_card(match: str) -> bool:
    digits = NON_DIGIT_PATTERN.sub("", match)
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(match: str) -> bool:
    return 10 <= len(NON_DIGIT_PATTERN.sub("", match)) <= 15


def _is_ipv4(match: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(match: str) -> bool:
    try:
        ipaddress.IPv6Address(match)
    except ValueError:
        return False
    return sum(map(bool, match.split(":"))) >= 3


def _is_iban(match: str) -> bool:
    iban = match.replace(" ", "")
    return 15 <= len(iban) <= 34 and passes_mod_97(iban)


def _is_ssn(match: str) -> bool:
    area, group, serial = map(int, match.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


@dataclass(frozen=True)
class Recognizer:
    """Pattern-based detector for one kind of personal data.

    ``pattern`` is matched left to right without overlaps, and a match that fails ``is_valid`` is
    discarded without a retry. ``clue`` is a cheap RE2 prefilter: texts that do not match it are
    skipped. ``context`` lists the nearby words that raise a span's score.
    """

    kind: str
    pattern: str
    clue: str
    score: float
    context: str
    is_valid: Callable[[str], bool] = bool

    def spans(self, text: str) -> Iterator[tuple[str, int, int, float]]:
        for match in regex.finditer(self.pattern, text):
            if self.is_valid(match[0]):
                yield self.kind, *match.span(), self._score(text, *match.span())

    def _score(self, text: str, start: int, end: int) -> float:
        window = f"{text[max(0, start - CONTEXT_CHARS) : start]} {text[end : end + CONTEXT_CHARS]}"
        words = set(WORD_PATTERN.findall(window.lower()))
        positive_words = words.intersection(self.context.split())
        negative_words = words & NEGATIVE_CONTEXT_WORDS
        return round(
            min(
                1.0,
                self.score
                + SUPPORT * bool(positive_words)
                + DOUBT * bool(negative_words),
            ),
            6,
        )


# These four score high enough that context never takes them below the default threshold. (*SKIP)
# does not change the matches; it avoids rescanning a long non-matching run from every position.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        clue=r"@[A-Za-z0-9-]+\.",
        score=0.9,
        context="contact email mail mailto write",
    ),
    Recognizer(
        "ip",
        r"[0-9]+(*SKIP)\.[0-9]+\.[0-9]+\.[0-9]+",
        clue=r"\.[0-9]+\.[0-9]+\.[0-9]",
        score=0.7,
        context="address client host ip login server",
        is_valid=_is_ipv4,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]++)++",
        clue=r"[0-9](?:[ -]?[0-9]){13}",
        score=0.8,
        context="amex card credit debit mastercard payment visa",
        is_valid=_is_card,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        clue=r"\+[0-9]",
        score=0.75,
        context="call fax mobile phone tel telephone",
        is_valid=_is_phone,
    ),
)

# Recognizers with a base score below the default threshold need a context word to reach it.
RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}| [A-Z0-9]{4}(?: (?![A-Z]+\b)[A-Z0-9]{1,4}){2,7})\b",
        clue=r"[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}",
        score=0.85,
        context="account bank iban transfer",
        is_valid=_is_iban,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])",
        clue=r"::[0-9A-Fa-f]|(?::[0-9A-Fa-f]{1,4}){7}",
        score=0.6,
        context="address client host ip ipv login server",
        is_valid=_is_ipv6,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        clue=r"-[0-9]{2}-[0-9]{4}",
        score=0.4,
        context="security social ssn taxpayer",
        is_valid=_is_ssn,
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+-]|[0-9][ .])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        clue=r"[0-9]{3}[ .-][0-9]{4}",
        score=0.4,
        context="call fax mobile phone tel telephone",
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start``, ``end`` and ``score`` of each finding in the text.

    Spans scoring at least ``threshold`` are sorted by start, with ties in ``recognizers`` order.
    Spans of different kinds may overlap. A null or empty text has no spans. Rows are processed
    independently without a shuffle, so ids, duplicates and other columns do not affect the result.
    """
    return docs.withColumn(
        "spans", _findings_column(docs, recognizers, threshold, mask=False)["spans"]
    )


def mask_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Replace each ``find_personal_data`` span in ``text`` with a tag such as ``<EMAIL>``.

    Overlapping spans are merged under the first span's tag. No rows are dropped, and texts without
    findings, including null and empty ones, are unchanged.
    """
    findings_col = unique_column_name(docs, "found")
    docs = docs.withColumn(
        findings_col, _findings_column(docs, recognizers, threshold, mask=True)
    )
    return docs.withColumn("text", coalesce(col(findings_col)["masked"], "text")).drop(
        findings_col
    )


def _findings_column(
    docs: DataFrame, recognizers: Sequence[Recognizer], threshold: float, mask: bool
) -> Column:
    return apply_text_udf(
        docs, partial(scan, recognizers, threshold, mask), FINDINGS_SCHEMA, 2**22
    )


def scan(
    recognizers: Sequence[Recognizer], threshold: float, mask: bool, texts: pa.Array
) -> pa.StructArray:
    """Return each text's ``spans``, plus its ``masked`` text if ``mask`` is set and spans exist."""
    spans = [[] for _ in range(len(texts))]
    for recognizer in recognizers:
        for i in np.flatnonzero(pc.match_substring_regex(texts, recognizer.clue)):
            candidates = recognizer.spans(texts[i].as_py())
            spans[i] += [span for span in candidates if span[-1] >= threshold]
    spans = [sorted(text_spans, key=lambda span: span[1]) for text_spans in spans]
    masked = [
        _mask_spans(text.as_py(), text_spans) if mask and text_spans else None
        for text, text_spans in zip(texts, spans)
    ]
    return struct_array(
        spans=pa.array(spans, pa.list_(SPAN_TYPE)), masked=pa.array(masked, pa.string())
    )


def _mask_spans(text: str, spans: Sequence[tuple[str, int, int, float]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
