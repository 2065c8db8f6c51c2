"""Test index search against brute force, and toxicity scores on held-out documents."""

from __future__ import annotations

import tracemalloc
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest

from milepost.llm.block_max import (
    DECIMALS,
    BlockMaxIndex,
    LightTermIndex,
    SparseRows,
    TieredIndex,
)
from milepost.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from milepost.llm.words import counts_to_bounds
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, TextGenerator, documents
from tests.support import make_df

LABEL_SCHEMA = "doc_id long, toxic int"

# Made-up words used as placeholders for insults.
INSULTS = "grub snarl blort fump drang skeeve".split()


def to_sparse_rows(matrix: np.ndarray) -> SparseRows:
    rows, terms = np.nonzero(matrix)
    return SparseRows(
        counts_to_bounds((matrix > 0).sum(axis=1)), terms, matrix[rows, terms]
    )


def make_unit_vectors(count: int, seed: int) -> np.ndarray:
    """Generate unit vectors and some zero rows. Few distinct weights and shared terms cause many ties."""
    rng = np.random.default_rng(seed)
    matrix = rng.integers(1, 3, (count, 40)) * (
        rng.random((count, 40)) < 0.6 / np.arange(1, 41)
    )
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)


@pytest.mark.parametrize(("count", "k"), [(700, 1), (700, 7), (3, 3)])
def test_block_max_search_matches_brute_force(count, k):
    rows = make_unit_vectors(count, 1)
    queries = make_unit_vectors(200, 2)
    neighbors, scores = BlockMaxIndex(
        to_sparse_rows(rows), 40, k, block_size=16
    ).search(to_sparse_rows(queries))
    similarities = (queries @ rows.T).round(DECIMALS)
    expected = np.argsort(-similarities, axis=1, kind="stable")[:, :k]
    assert scores == pytest.approx(np.take_along_axis(similarities, expected, axis=1))
    assert (neighbors == np.where(scores > 0, expected, -1)).all()


@pytest.mark.parametrize("border", [0, 0.3, 0.6, 2])
@pytest.mark.parametrize(("count", "n_terms"), [(700, 1), (700, 4), (700, 40), (9, 4)])
def test_tiered_search_matches_brute_force(count, n_terms, border):
    rows = make_unit_vectors(count, 1)
    queries = make_unit_vectors(200, 2)
    neighbors, scores = TieredIndex(to_sparse_rows(rows), n_terms, 7, border).search(
        to_sparse_rows(queries)
    )
    similarities = (queries @ rows.T).round(DECIMALS)
    expected = np.argsort(-similarities, axis=1, kind="stable")[:, :7]
    assert (scores == np.take_along_axis(similarities, expected, axis=1)).all()
    assert (neighbors == np.where(scores > 0, expected, -1)).all()


def test_skips_word_scoring_for_examples_pruned_by_markers(spark, monkeypatch):
    generator = TextGenerator(4)
    pair_counts = []
    add_postings = LightTermIndex.add_postings

    def spy_add_postings(light_index, queries, rare_terms, approx_scores):
        pair_counts.append(approx_scores.size)
        add_postings(light_index, queries, rare_terms, approx_scores)

    texts = [
        generator.prose(50) + f" {' '.join(INSULTS)}" * 3 * (n % 2) for n in range(296)
    ]
    labels_df = make_df(
        spark, [{"doc_id": n, "toxic": n % 2} for n in range(256)], LABEL_SCHEMA
    )
    model = fit_toxicity(documents(spark, list(enumerate(texts))), labels_df)
    monkeypatch.setattr(LightTermIndex, "add_postings", spy_add_postings)
    scores = model.assess(pa.array(texts[256:])).field("score").to_numpy()
    assert (scores >= 0.5).tolist() == [False, True] * 20
    assert sum(pair_counts) == 40 * 128


def test_light_term_split_does_not_change_results():
    rows = to_sparse_rows(make_unit_vectors(700, 1))
    queries = to_sparse_rows(make_unit_vectors(200, 2))
    neighbors, scores = BlockMaxIndex(rows, 2, 7, block_size=16).search(queries)
    expected, expected_scores = BlockMaxIndex(rows, 40, 7, block_size=16).search(
        queries
    )
    assert (neighbors == expected).all() and scores == pytest.approx(expected_scores)


def test_float32_weights_give_exact_scores():
    rng = np.random.default_rng(3)
    rows = (0.15 + rng.random((500, 40)) * 1e-7).astype(np.float32)
    queries = make_unit_vectors(200, 2).astype(np.float32)
    neighbors, scores = BlockMaxIndex(to_sparse_rows(rows), 2, 7, block_size=16).search(
        to_sparse_rows(queries)
    )
    similarities = (queries.astype(float) @ rows.astype(float).T).round(DECIMALS)
    expected = np.argsort(-similarities, axis=1, kind="stable")[:, :7]
    assert (scores == np.take_along_axis(similarities, expected, axis=1)).all()
    assert (neighbors == np.where(scores > 0, expected, -1)).all()


def test_language_specific_common_words_need_no_postings():
    rng = np.random.default_rng(5)

    def make_term_vectors(count: int) -> np.ndarray:
        """Generate vectors for four languages with 200 words each, plus 400 shared rare words."""
        language_mask = rng.integers(0, 4, (count, 1)) == np.arange(800) // 200
        probabilities = np.hstack([language_mask * 0.18, np.full((count, 400), 0.005)])
        weights = rng.random(probabilities.shape, np.float32) / 4
        return weights * (rng.random(probabilities.shape) < probabilities)

    rows = make_term_vectors(5000)
    queries = make_term_vectors(700)
    index = BlockMaxIndex(to_sparse_rows(rows), 2, 7)
    neighbors, scores = index.search(to_sparse_rows(queries))
    similarities = (queries.astype(float) @ rows.astype(float).T).round(DECIMALS)
    expected = np.argsort(-similarities, axis=1, kind="stable")[:, :7]
    assert (neighbors == expected).all()
    assert (scores == np.take_along_axis(similarities, expected, axis=1)).all()
    assert len(index.light.places) < np.count_nonzero(rows) / 5


def test_search_peak_memory_stays_below_full_score_matrix():
    rng = np.random.default_rng(6)
    rows, queries = (rng.random((count, 6), np.float32) for count in (30_000, 128))
    index = BlockMaxIndex(to_sparse_rows(rows), 2, 7)
    tracemalloc.start()
    index.search(to_sparse_rows(queries))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 8 * len(rows) * len(queries)


def test_examples_are_weighted_and_searched_only_on_executors(spark, monkeypatch):
    def fail_on_driver(*_):
        raise AssertionError("This work belongs in a task")

    generator = TextGenerator(9)
    docs_df = documents(spark, [(n, generator.prose(50)) for n in range(40)])
    collected_dfs = []
    to_arrow = type(docs_df).toArrow
    monkeypatch.setattr(BlockMaxIndex, "search", fail_on_driver)
    monkeypatch.setattr(
        type(docs_df), "toArrow", lambda df: collected_dfs.append(df) or to_arrow(df)
    )
    model = fit_toxicity(
        docs_df, make_df(spark, [(n, n % 2) for n in range(40)], LABEL_SCHEMA)
    )
    assert model.voters.doc_ids.tolist() == list(range(40))
    assert {dtype for df in collected_dfs for _, dtype in df.dtypes} <= {
        "int",
        "bigint",
        "double",
    }


def test_search_prunes_most_blocks(monkeypatch):
    index = BlockMaxIndex(
        to_sparse_rows(make_unit_vectors(2000, 1)), 40, 3, block_size=8
    )
    block_counts = []
    original_score = index._score
    monkeypatch.setattr(
        index,
        "_score",
        lambda *args: block_counts.append(len(args[1])) or original_score(*args),
    )
    index.search(to_sparse_rows(make_unit_vectors(100, 2)))
    assert sum(block_counts) < 100 * index.n_blocks / 3


def test_scores_held_out_documents_accurately_with_evidence(spark):
    generator = TextGenerator(4)
    texts = [generator.prose(generator.random.randint(40, 300)) for _ in range(900)]
    texts[::6] = [generator.edited(text, 4, INSULTS) for text in texts[::6]]
    long_text = generator.prose(40_000)
    rows = [
        *enumerate(texts),
        *EDGE_CASE_DOCUMENTS,
        (9010, long_text),
        (9011, f"{long_text} {' '.join(INSULTS * 90)}"),
    ]
    docs_df = documents(spark, rows)
    model = fit_toxicity(
        docs_df,
        make_df(spark, [(n, int(n % 6 == 0)) for n in range(600)], LABEL_SCHEMA),
    )
    actual = score_toxicity(docs_df, model).collect()
    assert [row[:2] for row in actual] == rows and {row["a.b"] for row in actual} == {
        "extra"
    }

    held_out = actual[600:900]
    assert (
        fmean((row.score >= 0.5) == (row.doc_id % 6 == 0) for row in held_out) >= 0.99
    )
    assert fmean(row.score for row in held_out) == pytest.approx(1 / 6, abs=0.02)
    assert all(
        hit.toxic == (hit.doc_id % 6 == 0) and hit.doc_id < 600
        for hit in held_out[0].evidence
    )
    assert len(held_out[0].evidence) == 15 and held_out[0].evidence[0].toxic
    assert [(row.score, row.evidence) for row in actual[900:903]] == [(0, [])] * 3
    assert [row.doc_id for row in actual[900:] if row.score >= 0.5] == [9011]

    clean_df = drop_toxic(docs_df, model)
    assert clean_df.schema == docs_df.schema and clean_df.count() == sum(
        row.score < 0.5 for row in actual
    )


def test_finds_nearest_examples_for_texts_without_markers(spark):
    generator = TextGenerator(7)
    texts = [generator.prose(80) for _ in range(60)]
    docs_df = documents(
        spark, [*enumerate(texts), (100, f"{texts[41]} more"), (101, texts[57][20:])]
    )
    model = fit_toxicity(
        docs_df, make_df(spark, [(n, 0) for n in range(60)], LABEL_SCHEMA)
    )
    actual = score_toxicity(docs_df, model).collect()
    assert [row.evidence[0].doc_id for row in actual] == [*range(60), 41, 57]


def test_pools_counts_across_rare_inflections_of_an_insult(spark):
    generator = TextGenerator(8)
    texts = [generator.prose(80) for _ in range(360)]
    # Append a made-up insult with a different suffix in each text.
    texts[::6] = [f"{text} blörf{n}a blörf{n}en" for n, text in enumerate(texts[::6])]
    docs_df = documents(spark, list(enumerate(texts)))
    model = fit_toxicity(
        docs_df,
        make_df(spark, [(n, int(n % 6 == 0)) for n in range(300)], LABEL_SCHEMA),
    )
    held_out = score_toxicity(docs_df, model).collect()[300:]
    assert [row.doc_id for row in held_out if row.score >= 0.5] == list(
        range(300, 360, 6)
    )


@pytest.mark.parametrize(
    "rows", [[], EDGE_CASE_DOCUMENTS], ids=["no documents", "no labels"]
)
def test_scores_are_zero_without_labelled_examples(spark, rows):
    docs_df = documents(spark, rows)
    scored_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, make_df(spark, [], LABEL_SCHEMA))
    )
    assert [row.score for row in scored_df.collect()] == [0] * len(rows)
