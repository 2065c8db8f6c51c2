"""Queries that run each operator on a full dataset with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    to_json,
    transform,
)

from milepost.llm.decontamination import flag_contaminated
from milepost.llm.extraction import extract_main_text
from milepost.llm.minhash import MinHashConfig
from milepost.llm.near_duplicates import find_near_duplicates
from milepost.llm.packing import ids_checksum, pack_documents
from milepost.llm.personal_data import BASE_RECOGNIZERS, find_personal_data
from milepost.llm.quality_classifier import fit_quality, score_quality
from milepost.llm.quality_rules import apply_quality_rules
from milepost.llm.runtime import text_or_empty
from milepost.llm.sharding import shard_by_bytes
from milepost.llm.toxicity import fit_toxicity, score_toxicity
from milepost.llm.warc import read_records, write_archive
from milepost.scratch import create_scratch_dir
from milepost.sources.datasets import read_dataset

VOCABULARY, END_ID = "word_bpe_49k.json", 2


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the production vocabulary path in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(read_dataset(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a 0.85 similarity threshold."""
    docs = read_dataset(spark, data_dir, "documents")
    return find_near_duplicates(docs, MinHashConfig(shingle_words=3, threshold=0.85))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC, read them back through the index, and return record metadata."""
    archive_dir = create_scratch_dir(spark)
    index = write_archive(read_dataset(spark, data_dir, "pages"), archive_dir)
    records = read_records(index, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 20% of the labels for evaluation."""
    docs, labels = (
        read_dataset(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    return score_toxicity(docs, fit_toxicity(docs, labels.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        to_json(F.slice("evidence", 1, 3)).alias("evidence"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report the item with the most overlap."""
    docs, benchmark = (
        read_dataset(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs.select("doc_id", "text"), benchmark).drop("text")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece's position and checksum."""
    docs = read_dataset(spark, data_dir, "documents")
    return pack_documents(docs, get_tokenizer_path(tokenizer_dir), END_ID).select(
        "doc_id",
        "start",
        "length",
        ids_checksum(col("ids"), col("length")).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def weak_label_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained only on heuristic labels."""
    docs = read_dataset(spark, data_dir, "documents")
    return score_quality(docs, fit_quality(docs)).select("doc_id", "score", "kept")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in eight byte-balanced shards, and its text checksum."""
    return shard_by_bytes(read_dataset(spark, data_dir, "documents"), shards=8).select(
        "doc_id",
        "size",
        crc32(text_or_empty()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans in each document, plus counts and a digest for the base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        formatted = transform(
            spans, lambda span: concat_ws(":", *(span[field] for field in fields))
        )
        return array_join(formatted, ",")

    base_kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]
    return find_personal_data(read_dataset(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the rules and isolation forest."""
    docs, labels = (
        read_dataset(spark, data_dir, name) for name in ("documents", "labels")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    results = apply_quality_rules(docs, labels)
    return results.select("doc_id", *count_cols, "base_failed", "kept", "anomaly_score")
