"""Encode text to token ids using a ``tokenizers`` file, with a per-worker cache of encoded words."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from milepost.llm.words import Words, counts_to_bounds, concat_ranges

MOST_REMEMBERED_IDS = 2**24

# Most words are plain: Latin letters with optional trailing punctuation.
LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
PUNCTUATION = ".,;:!?#$%&*"
PLAIN_WORD_PATTERN = re.compile(f"([{LETTERS}]+)([{re.escape(PUNCTUATION)}]*)")

# A fast path is enabled only if it matches the tokenizer's output on these probes.
SPACING_PROBE = (
    " It's  the\ttime,\r\nof 12 3.5 É \u0301x ΟΔΟΣ <a> 's 日本 語 !\v?\f. \n"
)
PLAIN_PROBES = [
    LETTERS + PUNCTUATION,
    *LETTERS,
    *(f"The{char}" for char in LETTERS + PUNCTUATION),
]


class Encoder:
    """Encodes whole texts without special tokens, truncation or padding.

    If the tokenizer drops whitespace, a text's ids are the concatenation of its words' ids. Words
    are then cached by hash, and only cache misses are tokenized. Plain words are mapped through a
    per-character translation table and passed directly to the tokenizer's model, because
    normalisation and pre-tokenization dominate its run time.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.dtype = np.dtype(
            "<u2" if self._tokenizer.get_vocab_size() <= 2**16 else "<u4"
        )
        per_word_ids = chain.from_iterable(map(self._text_ids, SPACING_PROBE.split()))
        self.drops_spaces = self._text_ids(SPACING_PROBE) == list(per_word_ids)
        self._tokenize = self._tokenizer.model.tokenize
        self._spelling = {ord(letter): self._spelled(letter) for letter in LETTERS}
        self.spells_plainly = all(
            self._word_ids(w) == self._text_ids(w) for w in PLAIN_PROBES
        )
        self._forget()

    def encode(
        self, texts: pa.Array, words: Words, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bounds and token ids of ``texts``, given their whitespace-split ``words``."""
        if not self.drops_spaces:
            counts, ids = self._encode(texts.to_pylist(), self._text_ids)
            return counts_to_bounds(counts), ids
        codes, unique_hashes = pd.factorize(hashes)
        word_indices = np.empty(len(unique_hashes), np.int64)
        word_indices[codes] = np.arange(len(codes))
        order = np.argsort(unique_hashes)
        entries = np.empty(len(unique_hashes), np.int64)
        entries[order] = self._entries(unique_hashes[order], word_indices[order], words)
        starts = self._starts[entries][codes]
        counts = self._counts[entries][codes]
        return (
            counts_to_bounds(counts)[words.bounds],
            self._ids[concat_ranges(starts, counts)],
        )

    def _entries(
        self, hashes: np.ndarray, word_indices: np.ndarray, words: Words
    ) -> np.ndarray:
        """Return the cache indices of the sorted ``hashes``, encoding and inserting any misses."""
        if len(self._ids) > MOST_REMEMBERED_IDS:
            self._forget()
        positions = np.searchsorted(self._hashes, hashes)
        is_new = self._hashes[positions] != hashes
        new_indices = word_indices[is_new]
        data = words.data.tobytes()
        spans = zip(
            words.starts[new_indices].tolist(), words.ends[new_indices].tolist()
        )
        encode_fn = self._word_ids if self.spells_plainly else self._text_ids
        counts, ids = self._encode(
            (data[start:end].decode() for start, end in spans), encode_fn
        )
        self._hashes = np.insert(self._hashes, positions[is_new], hashes[is_new])
        self._starts = np.insert(
            self._starts,
            positions[is_new],
            len(self._ids) + counts_to_bounds(counts)[:-1],
        )
        self._counts = np.insert(self._counts, positions[is_new], counts)
        self._ids = np.concatenate([self._ids, ids])
        return positions + counts_to_bounds(is_new)[:-1]

    def _forget(self) -> None:
        """Reset the cache, leaving the maximum hash as a sentinel so lookups stay in bounds."""
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._starts, self._counts = np.zeros((2, 1), np.int32)
        self._ids = np.zeros(0, self.dtype)

    def _encode(
        self, texts: Iterable[str], encode_fn: Callable
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count of each text and the concatenated token ids."""
        counts, all_ids = [], []
        for ids in map(encode_fn, texts):
            counts.append(len(ids))
            all_ids += ids
        return np.array(counts, np.int32), np.array(all_ids, self.dtype)

    def _text_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _word_ids(self, word: str) -> list[int]:
        match = PLAIN_WORD_PATTERN.fullmatch(word)
        if match is None:
            return self._text_ids(word)
        letters, punct = match.groups()
        tokens = self._tokenize(letters.translate(self._spelling))
        return [
            token.id for token in (tokens + self._tokenize(punct) if punct else tokens)
        ]

    def _spelled(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = (
            normalizer.normalize_str(letter) if normalizer is not None else letter
        )
        if pre_tokenizer is None:
            return normalized
        return "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized))


@dataclass(frozen=True)
class SharedTokenizer:
    """A broadcastable tokenizer. A worker caches its encoder until a task doesn't use it."""

    definition: str

    @cached_property
    def encoder(self) -> Encoder:
        return Encoder(self.definition)
