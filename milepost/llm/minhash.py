"""Shingling, MinHash signatures, and a sequential test for pruning candidate pairs.

The test follows Satuluri and Parthasarathy, "Bayesian locality sensitive hashing for fast
similarity search", VLDB 2012. Signatures keep one byte of each minimum; see Li and Koenig, "b-bit
minwise hashing", WWW 2010.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from milepost.llm.words import (
    GOLDEN_RATIO_64,
    Words,
    counts_to_bounds,
    distinct,
    hash_windows,
    mix64,
    segment_ids,
    concat_ranges,
)

HASHES_PER_BATCH = 32
SHINGLES_PER_BATCH = 512
COLLISION_PROBABILITY = 1 / 256


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and false negative rate for near-duplicate detection.

    Two texts are near-duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``threshold``. A pair exactly at the threshold is missed with probability
    at most ``miss_probability``. That budget is split evenly between LSH banding, where it sets the
    number of bands, and pruning.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-6
    band_rows: int = 6

    def __post_init__(self) -> None:
        sizes_valid = self.shingle_words > 0 and self.band_rows > 0
        if not (
            sizes_valid and 0 < self.threshold < 1 and 0 < self.miss_probability < 1
        ):
            raise ValueError(
                f"Sizes must be positive, and shares between 0 and 1: {self}"
            )

    @property
    def bands(self) -> int:
        return ceil(
            log(self.miss_probability / 2) / log(1 - self.threshold**self.band_rows)
        )

    @property
    def batches(self) -> int:
        return ceil(self.bands * self.band_rows / HASHES_PER_BATCH)

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the bounds and sorted hashes of each text's distinct shingles, ignoring ASCII case.

        A text shorter than one shingle yields a single shingle. A text with no words yields none.
        """
        words = Words.between_spaces(pc.ascii_lower(texts))
        word_counts = np.diff(words.bounds)
        padding = self.shingle_words - 1
        padded_bounds = counts_to_bounds(word_counts + padding)
        padded = np.zeros(padded_bounds[-1], np.uint64)
        padded[np.arange(word_counts.sum()) + padding * segment_ids(words.bounds)] = (
            words.hashes()
        )
        shingle_counts = np.maximum(word_counts - padding, word_counts > 0)
        hashes = hash_windows(padded, self.shingle_words)[
            concat_ranges(padded_bounds[:-1], shingle_counts)
        ]
        return distinct(counts_to_bounds(shingle_counts), hashes)[:2]

    def signatures(self, bounds: np.ndarray, shingles: np.ndarray) -> np.ndarray:
        """Return a row of signature bytes per set. Each odd multiplier permutes 32-bit integers."""
        seeds = np.arange(1, self.batches * HASHES_PER_BATCH + 1, dtype=np.uint64)
        multipliers = mix64(seeds * GOLDEN_RATIO_64).astype(np.uint32) | 1
        values = (shingles.astype(np.uint32) | 1)[:, None]
        min_hashes = np.full((len(bounds) - 1, len(multipliers)), 2**32 - 1, np.uint32)
        for signature, (start, end) in zip(min_hashes, pairwise(bounds.tolist())):
            for offset in range(start, end, SHINGLES_PER_BATCH):
                permuted = (
                    values[offset : min(offset + SHINGLES_PER_BATCH, end)] * multipliers
                )
                np.minimum(signature, permuted.min(axis=0), out=signature)
        return mix64(min_hashes.astype(np.uint64)).astype(np.uint8)

    def posterior(self, num_hashes: int) -> np.ndarray:
        """Return P(similarity >= threshold) for each match count, assuming a uniform prior."""
        similarity = (np.arange(2000) + 0.5) / 2000
        match_prob = similarity + (1 - similarity) * COLLISION_PROBABILITY
        matches = np.arange(num_hashes + 1)[:, None]
        log_likelihood = matches * np.log(match_prob) + (
            num_hashes - matches
        ) * np.log1p(-match_prob)
        likelihood = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
        return likelihood[:, similarity >= self.threshold].sum(axis=1) / likelihood.sum(
            axis=1
        )

    @cached_property
    def matches_needed(self) -> list[int]:
        """Minimum cumulative match count a pair needs after each batch to avoid being pruned.

        A pair at the threshold produces a count with posterior p with probability at most
        p / (1 - threshold).
        """
        min_posterior = self.miss_probability / 2 / self.batches * (1 - self.threshold)
        hash_counts = HASHES_PER_BATCH * np.arange(1, self.batches + 1)
        return [
            int(np.argmax(self.posterior(count) >= min_posterior))
            for count in hash_counts
        ]

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the candidate pairs that are not pruned by any signature batch."""
        batches = signatures.reshape(-1, self.batches, HASHES_PER_BATCH)
        candidates = np.arange(len(left))
        matches = np.zeros(len(left), np.int64)
        for batch, min_matches in enumerate(self.matches_needed):
            is_match = (
                batches[left[candidates], batch] == batches[right[candidates], batch]
            )
            matches += is_match.sum(axis=1, dtype=np.uint8)
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
            if not len(candidates):
                break
        return candidates

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(str(self.threshold)).as_integer_ratio()

    def holds(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check if two full, sorted shingle sets meet the Jaccard threshold, in exact arithmetic."""
        merged = np.concatenate([left, right])
        merged.sort(kind="stable")
        intersection_size = int(np.count_nonzero(merged[1:] == merged[:-1]))
        numerator, denominator = self._ratio
        return (
            intersection_size * denominator
            >= (len(merged) - intersection_size) * numerator
        )
