"""Tests that packed sequences contain exactly the token ids the tokenizer produces."""

from __future__ import annotations

import zlib
from collections import Counter
from functools import cache
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from milepost.llm import tokens
from milepost.llm.hilbert import hilbert_index
from milepost.llm.packing import assemble_sequences, ids_checksum, pack_documents
from milepost.llm.queries import get_tokenizer_path
from milepost.llm.words import Words
from milepost.scratch import materialize
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, TextGenerator, documents

TEXT_FRAGMENTS = [
    *"aIßÉíàΣ1.,!' \n\t\v\x1c\x85\xa0̸́̇<=日\U0001f697",
    "'s",
    "The",
    "<|endoftext|>",
]


@cache
def tokenizer_and_encoder(
    name: str = "word_bpe_49k.json",
) -> tuple[Tokenizer, tokens.Encoder]:
    tokenizer_json = (
        Path(get_tokenizer_path()).with_name(name).read_text(encoding="utf-8")
    )
    return Tokenizer.from_str(tokenizer_json), tokens.Encoder(tokenizer_json)


def assert_matches_tokenizer(texts: list[str], *name: str) -> None:
    tokenizer, encoder = tokenizer_and_encoder(*name)
    words = Words.between_spaces(pa.array(texts, pa.string()))
    offsets, ids = encoder.encode(pa.array(texts, pa.string()), words, words.hashes())
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), max_size=4
    )
)
def test_cached_word_encoding_matches_full_text_tokenization(texts):
    _, encoder = tokenizer_and_encoder()
    assert encoder.drops_spaces and encoder.spells_plainly
    assert_matches_tokenizer(texts)


def test_encoder_handles_full_cache_and_whitespace_preserving_tokenizer(monkeypatch):
    monkeypatch.setattr(tokens, "MOST_REMEMBERED_IDS", 3)
    for text in ("one two  three\nfour", "four five one"):
        assert_matches_tokenizer([text])
        assert_matches_tokenizer([text], "byte_bpe_50k.json")


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    positions = hilbert_index(cells, bits)
    assert sorted(positions) == list(range(len(cells)))
    assert (
        np.abs(np.diff(cells[np.argsort(positions)], axis=0)).sum(axis=1) == 1
    ).all()


def test_packing_fills_sequences_without_gaps_and_clusters_languages(spark):
    generators = [
        TextGenerator(7),
        TextGenerator(8, "zy xo qu wh", "el la de que y".split()),
    ]
    rows = [(i, generators[i % 2].prose(200)) for i in range(60)]
    rows += [*EDGE_CASE_DOCUMENTS, (9010, generators[0].prose(5000))]
    chunks_df = materialize(
        pack_documents(documents(spark, rows), get_tokenizer_path(), 2, capacity=128)
    )
    checksummed_df = chunks_df.withColumn(
        "crc", ids_checksum(col("ids"), col("length"))
    )
    token_stream, rebuilt_docs = [], []
    for chunk in checksummed_df.orderBy("sequence_id", "offset").collect():
        ids = np.frombuffer(chunk.ids, "<u2")
        assert divmod(len(token_stream), 128) == (chunk.sequence_id, chunk.offset)
        assert 0 < chunk.length == len(ids) <= 128 - chunk.offset
        assert chunk.crc == zlib.crc32(ids.astype("<u4"))
        if chunk.start == 0:
            rebuilt_docs.append((chunk.doc_id, chunk.doc_tokens, []))
        assert (chunk.doc_id, chunk.start) == (
            rebuilt_docs[-1][0],
            len(rebuilt_docs[-1][2]),
        )
        rebuilt_docs[-1][2].extend(ids.tolist())
        token_stream += ids.tolist()

    encode = tokenizer_and_encoder()[0].encode
    expected = [
        (doc_id, (*encode(text or "", add_special_tokens=False).ids, 2))
        for doc_id, text in rows
    ]
    assert Counter((doc_id, tuple(ids)) for doc_id, _, ids in rebuilt_docs) == Counter(
        expected
    )
    assert all(num_tokens == len(ids) for _, num_tokens, ids in rebuilt_docs)
    languages = [doc_id % 2 for doc_id, _, _ in rebuilt_docs if doc_id in range(60)]
    assert np.count_nonzero(np.diff(languages)) <= 3

    sequences = [
        row.ids
        for row in assemble_sequences(chunks_df, 128, 300)
        .orderBy("sequence_id")
        .collect()
    ]
    assert np.frombuffer(b"".join(sequences), "<u2").tolist() == token_stream + [
        300
    ] * (-len(token_stream) % 128)


def test_no_documents(spark):
    assert pack_documents(documents(spark, []), get_tokenizer_path(), 2).collect() == []
