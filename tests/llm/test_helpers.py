"""Tests for shared operator helpers: word arrays, lookup joins and the optimizer."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from milepost.llm import lookup
from milepost.llm.labels import get_valid_labels
from milepost.llm.logistic import minimise
from milepost.llm.runtime import iter_text_slices
from milepost.llm.words import Words
from tests.support import make_df, get_physical_plan


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab\x00é \n\t\xa0\U0001f697", max_size=40), max_size=6))
def test_words_and_hashes_match_whitespace_split(texts):
    words = Words.between_spaces(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    actual = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert actual == sum(expected, [])
    assert np.diff(words.bounds).tolist() == list(map(len, expected))
    hashes = words.hashes().tolist()
    assert len(set(actual)) == len(set(hashes)) == len(set(zip(actual, hashes)))


def test_terms_ignore_case_and_punctuation_in_any_script():
    quoted, plain = (
        Words.terms(pa.array([text])) for text in ("«ÉTÉ», “R2”…Да!", "été r2 да")
    )
    assert quoted.hashes().tolist() == plain.hashes().tolist()


def test_slicing_does_not_split_texts():
    texts = ["a" * 500, None, "b", "c" * 300, ""]
    slices = [
        text_slice.to_pylist() for text_slice in iter_text_slices(pa.array(texts), 200)
    ]
    assert len(slices) > 1 and sum(slices, []) == [text or "" for text in texts]


@pytest.mark.parametrize("limit", [0, 2**20])
def test_broadcast_and_salted_lookup_joins_match(spark, monkeypatch, limit):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", limit)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 10)
    skewed_df = spark.range(120, numPartitions=4).selectExpr(
        "nullif(least(id, 20), 3) AS _key", "0 AS hit"
    )
    lookup_df = make_df(
        spark,
        [(20, "hot"), (1, "cold"), (77, "unused"), (None, "null")],
        "k long, v string",
    )
    joined_df = lookup.lookup_join(skewed_df, col("_key"), lookup_df, "hit")
    assert joined_df.columns == ["_key", "hit"] and (
        "_salt" in get_physical_plan(joined_df)
    ) == (limit == 0)
    assert Counter(row.hit and row.hit.v for row in joined_df.collect()) == {
        "hot": 100,
        "cold": 1,
        None: 19,
    }


def test_excludes_invalid_and_conflicting_labels(spark):
    rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (None, 1),
        (4, 7),
        (5, 0),
        (5, None),
    ]
    labels_df = make_df(spark, rows, "doc_id long, toxic int")
    assert sorted(get_valid_labels(labels_df, "toxic").collect()) == [(1, 1), (5, 0)]


def test_optimizer_converges_on_ill_conditioned_quadratic():
    curvature = np.array([1000.0, 1.0, 0.05])
    optimum = np.array([3.0, -2.0, 10.0])
    solution = minimise(
        lambda x: (curvature @ (x - optimum) ** 2, 2 * curvature * (x - optimum)),
        np.zeros(3),
        80,
    )
    assert solution == pytest.approx(optimum, abs=1e-2)
