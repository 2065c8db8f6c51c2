"""Test text statistics against brute force, and both quality filters on synthetic junk text."""

from __future__ import annotations

import re
from collections import Counter
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from milepost.llm.isolation_forest import IsolationForest
from milepost.llm.label_model import ABSTAIN, LabelModel
from milepost.llm.quality_classifier import fit_quality, score_quality
from milepost.llm.quality_rules import (
    SCORE_STEPS,
    apply_quality_rules,
    find_best_cutoff,
)
from milepost.llm.text_statistics import COUNTS, compute_text_counts
from milepost.llm.words import Words
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    TextGenerator,
    documents,
    make_corpus_with_junk,
)
from tests.support import make_df

LABEL_SCHEMA = "doc_id long, quality int"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
TEXT_FRAGMENTS = [*"aé#<\U0001f697 \n\r\xa0", "a b c d ", "a a a a a ", "one line\n"]


def plain_counts(text: str) -> tuple[int, ...]:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(8)
    }
    symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), max_size=4
    )
)
def test_text_counts_match_brute_force(texts):
    words = Words.between_spaces(pa.array(texts * 2, pa.string()))
    counts = compute_text_counts(words, words.hashes())
    assert list(counts) == list(COUNTS)
    assert list(zip(*(counts[name] for name in COUNTS[:5]))) == list(
        map(plain_counts, texts * 2)
    )


def test_isolation_forest_scores_outliers_highest():
    points = np.vstack(
        [np.random.default_rng(1).normal(size=(500, 3)), [[9, 0, 0], [0, -7, 7]]]
    )
    scores = IsolationForest.grow(points, trees=100, per_tree=500, seed=0).score(points)
    assert set(np.argsort(scores)[-2:]) == {500, 501} and np.median(scores) < 0.5
    assert IsolationForest.grow(np.ones((9, 3)), 5, 128, 0).score(
        points
    ) == pytest.approx(0.5)


@pytest.mark.parametrize(
    ("gains", "step"),
    [
        ([], SCORE_STEPS),
        ([(400, 5)], SCORE_STEPS),
        ([(700, -3), (400, 5), (450, -1), (500, 2)], 600),
    ],
)
def test_best_cutoff_minimizes_errors(gains, step):
    assert find_best_cutoff(gains) == step


def test_rules_and_forest_reject_unlabelled_junk(spark):
    rows, quality = make_corpus_with_junk(800, seed=10)
    rows += [*EDGE_CASE_DOCUMENTS, (9010, TextGenerator(11).prose(30_000))]
    labels_df = make_df(spark, list(quality.items())[:400], LABEL_SCHEMA)
    actual = apply_quality_rules(documents(spark, rows), labels_df).collect()
    expected = Counter((doc_id, *plain_counts(text or "")) for doc_id, text in rows)
    assert Counter(row[:6] for row in actual) == expected
    assert (
        fmean(
            row.kept == quality[row.doc_id]
            for row in actual
            if row.doc_id in range(400, 800)
        )
        >= 0.98
    )
    assert [row.doc_id for row in actual if row.kept and row.doc_id not in quality] == [
        9010
    ]
    assert not any(row.kept and row.base_failed for row in actual)


@pytest.mark.parametrize("count", [0, 20])
def test_only_base_rules_apply_without_labels(spark, count):
    actual = apply_quality_rules(
        documents(spark, make_corpus_with_junk(count, 12)[0]),
        make_df(spark, [], LABEL_SCHEMA),
    ).collect()
    assert len(actual) == count and all(row.kept != row.base_failed for row in actual)


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(3)
    accuracies = np.array([0.97, 0.9, 0.8, 0.6, 0.55])
    y_true = rng.random((20_000, 1)) < 0.7
    votes = (y_true == (rng.random((20_000, 5)) < accuracies)).astype(np.uint8)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert model.prior == pytest.approx(0.7, abs=0.02)
    majority_vote = (votes == 1).sum(axis=1) >= (votes == 0).sum(axis=1)
    assert np.mean((model.posterior(votes) > 0.5) == y_true.T) > np.mean(
        majority_vote == y_true.T
    )


def test_weakly_supervised_classifier_generalizes_to_unseen_documents(spark):
    model = fit_quality(
        documents(spark, make_corpus_with_junk(600, seed=13)[0] + EDGE_CASE_DOCUMENTS)
    )
    rows, quality = make_corpus_with_junk(200, seed=14)
    rows += [*EDGE_CASE_DOCUMENTS, (9010, TextGenerator(15).prose(30_000))]
    actual = score_quality(documents(spark, rows), model).collect()
    assert [row[:2] for row in actual] == rows and {row.label for row in actual} == {
        "extra"
    }
    assert fmean(row.kept == quality[row.doc_id] for row in actual[:200]) >= 0.99
    assert [row.score for row in actual[200:203]] == [0, 0, 0] and actual[-1].kept
    assert all(0.5 < accuracy <= 1 for _, accuracy in model.accuracies())


def test_classifier_handles_empty_input(spark):
    docs_df = documents(spark, [])
    assert score_quality(docs_df, fit_quality(docs_df)).collect() == []
