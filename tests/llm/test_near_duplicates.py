"""Tests that compare near-duplicate groups with a brute-force reference implementation."""

from __future__ import annotations

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from milepost.llm.minhash import MinHashConfig
from milepost.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from milepost.llm.queries import near_duplicate_groups
from milepost.plain_sql import load_query_sql
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, TextGenerator, documents
from tests.support import assert_same_rows, find_connected_components

TRIGRAM_SIMILARITY = MinHashConfig(shingle_words=3, threshold=0.85)


def shingles(text: str | None, width: int) -> set[tuple]:
    words = re.findall(rb"\S+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force(rows: list[tuple], config: MinHashConfig) -> Counter:
    shingle_sets = [shingles(text, config.shingle_words) for _, text in rows]
    nodes = [
        i
        for i, (doc_id, _) in enumerate(rows)
        if doc_id is not None and shingle_sets[i]
    ]
    threshold = Fraction(str(config.threshold))
    edges = [
        (a, b)
        for a, b in combinations(nodes, 2)
        if (num_shared := len(shingle_sets[a] & shingle_sets[b]))
        >= threshold * (len(shingle_sets[a]) + len(shingle_sets[b]) - num_shared)
    ]
    group_ids = {
        i: min(rows[j][0] for j in component)
        for component in find_connected_components(nodes, edges)
        for i in component
    }
    return Counter(
        (
            doc_id,
            len(shingle_sets[i]),
            group_ids.get(i, doc_id),
            group_ids.get(i, doc_id) == doc_id,
        )
        for i, (doc_id, _) in enumerate(rows)
    )


def make_similar_pairs(num_shared: int, num_unique: int, num_pairs: int) -> list[str]:
    """Build text pairs with word-trigram Jaccard similarity num_shared / (num_shared + num_unique)."""
    word_lists = [
        [f"w{pair}x{i}" for i in range(num_shared + num_unique + 2)]
        for pair in range(num_pairs)
    ]
    return [
        " ".join(part)
        for words in word_lists
        for part in (words, words[: num_shared + 2])
    ]


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    def count_retained_pairs(num_shared: int) -> int:
        texts = pa.array(make_similar_pairs(num_shared, 100 - num_shared, 1000))
        signatures = TRIGRAM_SIMILARITY.signatures(*TRIGRAM_SIMILARITY.shingles(texts))
        return len(
            TRIGRAM_SIMILARITY.survivors(
                signatures, np.arange(0, 2000, 2), np.arange(1, 2000, 2)
            )
        )

    assert (count_retained_pairs(85), count_retained_pairs(45)) == (1000, 0)


def test_higher_miss_probability_prunes_earlier_with_fewer_bands():
    relaxed_config = MinHashConfig(3, 0.85, miss_probability=0.01)
    assert relaxed_config.bands < TRIGRAM_SIMILARITY.bands
    assert relaxed_config.matches_needed[0] > TRIGRAM_SIMILARITY.matches_needed[0]
    with pytest.raises(ValueError, match="between 0 and 1"):
        MinHashConfig(threshold=85)


def test_groups_spanning_multiple_blocks_match_brute_force(spark):
    generator = TextGenerator(2)
    base_text = generator.prose(120)
    long_text = generator.prose(30_000)
    texts = [
        generator.edited(base_text, generator.random.randint(0, 5)) for _ in range(150)
    ]
    edit_chain = [generator.prose(100)]
    for _ in range(40):
        edit_chain.append(generator.edited(edit_chain[-1], 2))
    texts += [
        *edit_chain,
        base_text.upper(),
        long_text,
        long_text + " end",
        *make_similar_pairs(17, 3, 1),
        "É b",
        "é b",
        "A B",
        "a\tb",
    ]
    texts += [text.replace("w", "v") for text in make_similar_pairs(84, 15, 1)]
    texts += [generator.prose(60) for _ in range(30)] + [edit_chain[7]] * 60
    generator.random.shuffle(texts)
    rows = [*enumerate(texts, -5), *EDGE_CASE_DOCUMENTS, (9010, ""), (None, base_text)]
    actual_df = find_near_duplicates(
        documents(spark, rows), TRIGRAM_SIMILARITY, block_rows=16
    )
    assert Counter(map(tuple, actual_df.collect())) == brute_force(
        rows, TRIGRAM_SIMILARITY
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    generator = TextGenerator(3)
    text = generator.prose(300)
    other_text = generator.prose(300)
    rows = [
        (3, text),
        (2, generator.edited(text, 1)),
        (4, text),
        (5, other_text),
        *EDGE_CASE_DOCUMENTS,
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.schema == docs_df.schema
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        {rows[1], rows[3], *EDGE_CASE_DOCUMENTS}
    )


def test_no_documents(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, small_data):
    connection = duckdb.connect()
    connection.read_parquet(f"{small_data}/documents.parquet").create_view("documents")
    expected = connection.sql(load_query_sql(near_duplicate_groups)).to_arrow_table()
    assert not all(expected["kept"].to_pylist())
    assert_same_rows(near_duplicate_groups(spark, small_data).toArrow(), expected)
