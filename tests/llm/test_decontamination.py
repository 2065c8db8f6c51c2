"""Decontamination tests that inject variants of synthetic benchmark questions into documents."""

from __future__ import annotations

import re

import pytest

from milepost.llm import decontamination
from milepost.llm.decontamination import drop_contaminated, flag_contaminated
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, TextGenerator, documents
from tests.support import make_df, get_physical_plan

ITEM_SCHEMA = "item_id long, text string"
QUESTION_TEMPLATE = (
    "{0} walks {3} {5} to school while {1} rides only {4} {6} to work, so how much farther than "
    "{1} does {2} travel in {7} days?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Alice", "Bob", "Alice", 3, 2, "miles", "miles", 5
)
PASSAGE = TextGenerator(5).prose(60)
BENCHMARK = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, PASSAGE),
    (3, None),
    (4, ""),
    (5, "far too short"),
]

# (injected text, expected item_id, expected reparameterised flag)
CASES = [
    (ORIGINAL_QUESTION, 1, False),
    (ORIGINAL_QUESTION.upper(), 1, False),
    (ORIGINAL_QUESTION.title(), 1, False),
    (ORIGINAL_QUESTION.lower().replace(" ", " |\n"), 1, False),
    (
        QUESTION_TEMPLATE.format(
            "Zoë", "Omar", "Zoë", "1,200.5", "seven", "km", "km", 9
        ),
        1,
        True,
    ),
    (QUESTION_TEMPLATE.format("Zoë", "Omar", "Kim", 8, 7, "km", "km", 9), None, False),
    (QUESTION_TEMPLATE.format("Zoë", "Zoë", "Zoë", 8, 7, "km", "km", 9), None, False),
    (
        QUESTION_TEMPLATE.format("Zoë", "Omar", "Zoë", 8, 7, "km", "hours", 9),
        None,
        False,
    ),
    (
        " ".join(
            QUESTION_TEMPLATE.format(a, b, a, 8, 7, "m", "m", 9)
            for a, b in [("Jo", "Al"), ("Al", "Ed")]
        ),
        1,
        True,
    ),
    (ORIGINAL_QUESTION.replace("work, so", "work and back, so"), 1, False),
    (" ".join(PASSAGE.split()[20:36]), 2, False),
    (" ".join(PASSAGE.split()[20:29]), None, False),
    ("far too short", 5, False),
    ("far too long", None, False),
    ("Ann Bob 1 2 3 4 5 6 km Cy Di 7 8 9", None, False),
]


def test_flags_only_copies_and_consistent_variants(spark):
    generator = TextGenerator(6)
    injected_texts = [
        f"{generator.prose(50)} {text} {generator.prose(50)}" for text, _, _ in CASES
    ]
    long_text = f"{generator.prose(20_000)} {PASSAGE} {ORIGINAL_QUESTION}"
    rows = [
        *enumerate(injected_texts),
        *EDGE_CASE_DOCUMENTS,
        (None, long_text),
        (None, long_text),
    ]
    actual = flag_contaminated(
        documents(spark, rows), make_df(spark, BENCHMARK, ITEM_SCHEMA)
    ).collect()
    assert [row[:2] for row in actual] == rows and {row.key for row in actual} == {
        "extra"
    }
    expected = (
        [case[1:] for case in CASES]
        + [(None, False)] * len(EDGE_CASE_DOCUMENTS)
        + [(1, False)] * 2
    )
    assert [(row.item_id, row.reparameterised) for row in actual] == expected
    assert all(row.contaminated == (row.item_id is not None) for row in actual)
    assert [
        (row.n_items, row.coverage) for row in (actual[0], actual[5], actual[-1])
    ] == [
        (1, 1),
        (0, 0),
        (2, 1),
    ]


def test_detects_short_and_mostly_numeric_items(spark):
    numbers = "12, 7, 3, 5, 2, 8, 19, 23, 41, 6, 9, 14"
    other_numbers = ", ".join(map(str, range(50, 62)))
    items = [
        (1, f"Find the median of {numbers}."),
        (2, "What is 12 + 7?"),
        (3, "1 1 2 3 5 8 13 21 34 55 89 144 233 377 610 987 1597 2584 4181 6765"),
        (4, f"{numbers}: which comes next?"),
        (5, "Add up all of " + "0 " * 20),
    ]
    cases = [
        (items[0][1], 1, 1, False),
        (f"now find the median of {other_numbers} by hand", 1, 1, True),
        (
            f"find the median of 50 51 52 53 and then read this table {other_numbers}",
            None,
            0,
            False,
        ),
        ("What is 12 + 7?", 2, 1, False),
        ("and so we ask once more: what is 12+7", 2, 1, False),
        ("What is 12 + 8?", None, 0, False),
        ("we get 2 3 5 8 13 21 34 55 89 144 233 377 610 here", 3, 0.65, False),
        (f"{other_numbers}: which comes next?", 4, 1, True),
        ("50 51 52 53: which comes next?", None, 0, False),
        (f"{other_numbers}, {other_numbers}", None, 0, False),
        (items[4][1], 5, 1, False),
        ("0 " * 7, None, 0, False),
    ]
    docs_df = documents(spark, [(doc_id, case[0]) for doc_id, case in enumerate(cases)])
    actual = flag_contaminated(docs_df, make_df(spark, items, ITEM_SCHEMA)).collect()
    assert [
        (row.text, row.item_id, row.coverage, row.reparameterised) for row in actual
    ] == cases
    clean_rows = drop_contaminated(
        docs_df, make_df(spark, items, ITEM_SCHEMA)
    ).collect()
    assert [row.text for row in clean_rows] == [
        case[0] for case in cases if case[1] is None
    ]


@pytest.mark.parametrize(
    ("rows", "items", "kept"),
    [
        ([], BENCHMARK, []),
        ([(1, ORIGINAL_QUESTION)], [], [1]),
        ([(1, ORIGINAL_QUESTION), (2, None)], [(None, ORIGINAL_QUESTION)], [2]),
    ],
    ids=["no documents", "no items", "item without id"],
)
def test_drop_contaminated_preserves_schema(spark, rows, items, kept):
    docs_df = documents(spark, rows)
    clean_df = drop_contaminated(docs_df, make_df(spark, items, ITEM_SCHEMA))
    assert (
        clean_df.schema == docs_df.schema
        and [row.doc_id for row in clean_df.collect()] == kept
    )


def test_plan_tokenizes_once_without_python_udfs(spark, small_data):
    docs_df = spark.read.parquet(f"{small_data}/documents.parquet")
    occurrences_df = decontamination._find_occurrences(
        docs_df, make_df(spark, BENCHMARK, ITEM_SCHEMA), decontamination.OverlapConfig()
    )
    plan = get_physical_plan(occurrences_df)
    assert plan.count("regexp_extract_all") == 1
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)
