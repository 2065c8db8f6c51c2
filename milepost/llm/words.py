"""Split and hash the words of a slice of texts using flat arrays, with no per-word Python objects.

A ragged array is a pair of ``bounds`` and values: text i maps to ``values[bounds[i]:bounds[i + 1]]``.
Words, lines and windows are compared by 64-bit hashes of their bytes.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from milepost.llm.runtime import binary_values

# The odd multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
NON_ASCII_SEPARATOR = r"[^\x00-\x7F\pL\pM\pN]"


@dataclass(frozen=True)
class Words:
    """The UTF-8 ``data`` of newline-terminated texts, with the byte offsets of their words."""

    data: np.ndarray
    byte_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Words:
        """Split texts on ASCII whitespace."""
        byte_bounds, data = _to_terminated_bytes(texts)
        return cls._runs(
            data, byte_bounds, (data != ord(" ")) & ~_in_char_range(data, "\t", "\r")
        )

    @classmethod
    def terms(cls, texts: pa.Array) -> Words:
        """Split texts into lowercase alphanumeric terms, in any script."""
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), NON_ASCII_SEPARATOR, " "
        )
        byte_bounds, data = _to_terminated_bytes(normalized)
        word_mask = (
            _in_char_range(data, "a", "z")
            | _in_char_range(data, "0", "9")
            | (data > 127)
        )
        return cls._runs(data, byte_bounds, word_mask)

    @classmethod
    def _runs(
        cls, data: np.ndarray, byte_bounds: np.ndarray, word_mask: np.ndarray
    ) -> Words:
        edges = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts = edges[0::2].copy()
        ends = edges[1::2].copy()
        return cls(
            data, byte_bounds, starts, ends, np.searchsorted(starts, byte_bounds)
        )

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)


def _to_terminated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bounds and bytes of the texts, each terminated by a newline.

    The buffer is padded with spaces so ``hash_spans`` can read eight bytes at any offset in a text.
    """
    terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
    bounds, data = binary_values(terminated, np.uint8)
    return bounds, np.concatenate([data, np.full(8, ord(" "), np.uint8)])


def _in_char_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span of ``data`` by summing the hashes of its eight-byte chunks."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        chunks = uint64_view[offsets] & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return mix64(
            chunks * MIX_MULTIPLIERS[1] + remaining.astype(np.uint64) * GOLDEN_RATIO_64
        )

    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_spans] - 1) // 8
    offsets = concat_ranges(starts[long_spans] + 8, n_extra_chunks, step=8)
    extra_hashes = hash_chunks(
        offsets, np.repeat(ends[long_spans], n_extra_chunks) - offsets
    )
    hashes[long_spans] += np.add.reduceat(
        extra_hashes, counts_to_bounds(n_extra_chunks)[:-1]
    )
    return hashes


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` values at each position, zero-padding at the end."""
    padded = np.concatenate([hashes, np.zeros(width - 1, np.uint64)])
    windows = hashes.copy()
    for shift in range(1, width):
        windows *= GOLDEN_RATIO_64
        windows += padded[shift : shift + len(hashes)]
    return mix64(windows)


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the text that each value belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` integers starting at each ``starts[i]``."""
    bounds = counts_to_bounds(counts)
    return np.repeat(starts - bounds[:-1] * step, counts) + np.arange(
        0, bounds[-1] * step, step
    )


def segment_sums(bounds: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum ``values`` per text along the first axis. Empty segments sum to zero."""
    totals = np.zeros(
        (len(bounds) - 1, *values.shape[1:]), np.result_type(values, np.int64)
    )
    non_empty = np.flatnonzero(np.diff(bounds))
    totals[non_empty] = np.add.reduceat(values, bounds[non_empty], dtype=totals.dtype)
    return totals


def distinct(
    bounds: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate each text's values, returning the bounds, sorted unique values and counts."""
    values = values.copy()
    for start, end in pairwise(bounds.tolist()):
        values[start:end].sort()
    is_run_start = np.ones(len(values) + 1, bool)
    is_run_start[1:-1] = values[1:] != values[:-1]
    is_run_start[bounds] = True
    run_starts = np.flatnonzero(is_run_start)
    return (
        np.searchsorted(run_starts, bounds),
        values[run_starts[:-1]],
        np.diff(run_starts),
    )
