"""Text counts and ratios used by the rule-based quality filters.

Words are delimited by ASCII whitespace. Lines end at ``\\n``, and blank lines are not counted.
"""

from __future__ import annotations

import string
from collections.abc import Mapping

import numpy as np

from milepost.llm.words import (
    GOLDEN_RATIO_64,
    Words,
    distinct,
    hash_spans,
    hash_windows,
    segment_ids,
    concat_ranges,
    segment_sums,
)

SYMBOLS = "#*$%&|<>"
SENTENCE_ENDS = ".?!\"')"
REPEAT_WINDOW = 8
SHORT_WORD_BYTES = 3

# Smooths the denominator of line ratios, since one duplicate in three lines is a weak signal.
EXTRA_LINES = 10

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_digits",
    "n_punctuation",
    "n_short_words",
    "n_plain_words",
    "n_sentences",
    "n_stutters",
    "n_distinct_words",
    "n_top_word",
)


def compute_text_counts(words: Words, hashes: np.ndarray) -> dict[str, np.ndarray]:
    """Compute the ``COUNTS`` for each text from its words and their hashes.

    ``word_chars`` counts code points in words, and ``n_dup_lines`` counts lines that duplicate an
    earlier line. ``n_repeat_words`` counts words covered by an 8-gram that occurs at least twice.
    Plain words end in a lowercase letter or non-ASCII character. Short words are plain words of at
    most three bytes, a proxy for function words. ``n_stutters`` counts words equal to the previous
    word, and ``n_top_word`` is the frequency of the text's most common word.
    """
    text_bytes = np.split(words.data, words.byte_bounds[1:])[:-1]
    histogram = np.array(
        [np.bincount(text, minlength=256) for text in text_bytes]
    ).reshape(-1, 256)

    def count_chars(chars: str) -> np.ndarray:
        return histogram[:, list(chars.encode())].sum(axis=1)

    def count_words(mask: np.ndarray) -> np.ndarray:
        return segment_sums(words.bounds, mask)

    lengths = words.ends - words.starts
    last_bytes = words.data[words.ends - 1]
    is_plain = ((last_bytes >= ord("a")) & (last_bytes <= ord("z"))) | (
        last_bytes > 127
    )
    continuation_bytes = histogram[:, 0x80:0xC0].sum(axis=1)
    salted_hashes = (
        hashes + segment_ids(words.bounds).astype(np.uint64) * GOLDEN_RATIO_64
    )
    n_lines, n_distinct_lines = _count_lines(words)
    vocabulary_bounds, _, frequencies = distinct(words.bounds, hashes)
    n_top_word = np.zeros(len(n_lines), np.int64)
    np.maximum.at(n_top_word, segment_ids(vocabulary_bounds), frequencies)
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": segment_sums(words.bounds, lengths) - continuation_bytes,
        "n_symbols": count_chars(SYMBOLS),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": count_words(
            _flag_repeated_words(words.bounds, salted_hashes)
        ),
        "n_lines": n_lines,
        "n_capitals": count_chars(string.ascii_uppercase),
        "n_digits": count_chars(string.digits),
        "n_punctuation": count_chars(string.punctuation),
        "n_short_words": count_words(is_plain & (lengths <= SHORT_WORD_BYTES)),
        "n_plain_words": count_words(is_plain),
        "n_sentences": count_words(
            np.isin(last_bytes, np.frombuffer(SENTENCE_ENDS.encode(), np.uint8))
        ),
        "n_stutters": count_words(np.diff(salted_hashes, prepend=np.uint64(0)) == 0),
        "n_distinct_words": np.diff(vocabulary_bounds),
        "n_top_word": n_top_word,
    }


def compute_text_ratios(counts: Mapping[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Compute length-normalised metrics for each text. All are 0 for a text with no words."""

    def ratio(numerator: str, denominator: str) -> np.ndarray:
        return counts[numerator] / np.maximum(counts[denominator], 1)

    return {
        "word_length": ratio("word_chars", "n_words"),
        "symbols": ratio("n_symbols", "word_chars"),
        "capitals": ratio("n_capitals", "word_chars"),
        "digits": ratio("n_digits", "word_chars"),
        "punctuation": ratio("n_punctuation", "word_chars"),
        "short_words": ratio("n_short_words", "n_words"),
        "plain_words": ratio("n_plain_words", "n_words"),
        "sentences": ratio("n_sentences", "n_words"),
        "stutters": ratio("n_stutters", "n_words"),
        "repeats": ratio("n_repeat_words", "n_words"),
        "dup_lines": counts["n_dup_lines"] / (counts["n_lines"] + EXTRA_LINES),
        "top_word": ratio("n_top_word", "n_words"),
        "variety": np.log1p(counts["n_distinct_words"]) / np.log(2 + counts["n_words"]),
    }


def _count_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    ends = np.flatnonzero(words.data == ord("\n"))
    starts = np.concatenate([[0], ends + 1])
    has_word = np.diff(np.searchsorted(words.starts, starts)) > 0
    starts = starts[:-1][has_word]
    ends = ends[has_word]
    bounds = np.searchsorted(starts, words.byte_bounds)
    distinct_bounds, _, _ = distinct(bounds, hash_spans(words.data, starts, ends))
    return np.diff(bounds), np.diff(distinct_bounds)


def _flag_repeated_words(bounds: np.ndarray, salted_hashes: np.ndarray) -> np.ndarray:
    """Flag words in repeated n-grams. Hashes are salted per text, so one sort covers all texts."""
    starts = concat_ranges(
        bounds[:-1], np.maximum(np.diff(bounds) - REPEAT_WINDOW + 1, 0)
    )
    window_hashes = hash_windows(salted_hashes, REPEAT_WINDOW)[starts]
    order = np.argsort(window_hashes)
    duplicates = np.flatnonzero(np.diff(window_hashes[order]) == 0)
    repeated_starts = starts[order[np.concatenate([duplicates, duplicates + 1])]]
    is_repeated = np.zeros(len(salted_hashes), bool)
    for shift in range(REPEAT_WINDOW):
        is_repeated[repeated_starts + shift] = True
    return is_repeated
