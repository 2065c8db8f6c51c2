"""Synthetic documents for testing the corpus operators."""

from __future__ import annotations

import random
from collections.abc import Iterable
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

STOP_WORDS = "the of and to a in is it on for".split()

# Names that operators use for output or intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "_key",
    "score",
    "digest",
    "group",
    "node",
    "label",
    "words",
    "count",
    "a.b",
)

# Null, empty, blank, one word, special characters, a duplicate row, a duplicate id, and a null id.
EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\v\f"),
    (9004, "word"),
    (9005, "É é\xa0  \x00 \U0001f697 日本語\x85 ﬁ"),
    (9006, "twice the very same row"),
    (9006, "twice the very same row"),
    (9004, "another text under a used id"),
    (None, "a row without any id"),
]


class TextGenerator:
    """Generates text from a synthetic vocabulary with Zipf-like word frequencies."""

    def __init__(
        self,
        seed: int,
        syllables: str = "ba ke li mo nu pa re si to vu",
        stop_words=STOP_WORDS,
    ):
        self.random = random.Random(seed)
        parts = syllables.split()
        self.words = [
            *stop_words,
            *(a + b + c for a in parts for b in parts for c in parts),
        ]
        self._chances = list(
            accumulate(1 / (rank + 3) for rank in range(len(self.words)))
        )

    def draw(self, num_words: int) -> list[str]:
        return self.random.choices(self.words, cum_weights=self._chances, k=num_words)

    def prose(self, num_words: int) -> str:
        sentences = []
        while num_words > 0:
            length = min(num_words, self.random.randint(5, 18))
            sentences.append(
                " ".join(self.draw(length)).capitalize()
                + self.random.choice([". ", ".\n"])
            )
            num_words -= length
        return "".join(sentences).strip()

    def edited(
        self, text: str, num_edits: int, replacements: list[str] | None = None
    ) -> str:
        """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
        words = text.split()
        for index in self.random.sample(range(len(words)), num_edits):
            words[index] = self.random.choice(replacements or self.words)
        return " ".join(words)

    def junk(self, kind: int, num_words: int) -> str:
        words = self.prose(num_words).split()
        return [
            " ".join(word + self.random.choice(["###", "$$$"]) for word in words),
            " | ".join(word for word in words if len(word) > 4),
            " ".join(f"{word.upper()}!!" for word in words),
            " ".join(words[:3] + words[3:4] * num_words),
        ][kind % 4]


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 2
) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, plus extra columns with conflicting names."""
    docs_df = make_df(spark, rows, "doc_id long, text string").coalesce(num_partitions)
    return docs_df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))


def make_corpus_with_junk(
    num_docs: int, seed: int
) -> tuple[list[tuple], dict[int, int]]:
    """Return documents and their quality labels. Every eighth document is junk."""
    generator = TextGenerator(seed)
    quality_labels = {doc_id: int(doc_id % 8 > 0) for doc_id in range(num_docs)}
    lengths = [generator.random.randint(60, 400) for _ in quality_labels]
    texts = [
        (
            generator.prose(length)
            if quality_labels[doc_id]
            else generator.junk(doc_id // 8, length)
        )
        for doc_id, length in enumerate(lengths)
    ]
    return list(enumerate(texts)), quality_labels
