"""Pipeline that turns raw documents into packed training sequences.

Filters out toxic documents, near-duplicates and benchmark-contaminated documents, in that order,
then masks PII and packs the rest. Each stage's output is materialized as Parquet in the shared
directory and read back by the next, so losing an executor recomputes at most the current stage.
A stage's intermediate tables are deleted as soon as its output is written.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from milepost.llm.decontamination import drop_contaminated
from milepost.llm.near_duplicates import drop_near_duplicates
from milepost.llm.packing import pack_documents
from milepost.llm.personal_data import mask_personal_data
from milepost.llm.queries import END_ID, get_tokenizer_path
from milepost.llm.toxicity import drop_toxic, fit_toxicity
from milepost.scratch import materialize_result
from milepost.sources.datasets import read_dataset


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with P(toxic) > 0.5. Keep empty texts, and all rows if there are no labels."""
    return drop_toxic(docs, fit_toxicity(docs, read_dataset(spark, sf_dir, "labels")))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping the smallest id in each cluster.

    Rows with no words or a null id are not clustered and are always kept.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are always kept."""
    return drop_contaminated(docs, read_dataset(spark, sf_dir, "benchmark"))


def mask_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``. Null text stays null."""
    return mask_personal_data(docs).withColumn("n_chars", length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return the segments with their ids.

    An empty text produces only the end-of-document token.
    """
    return pack_documents(docs, get_tokenizer_path(), END_ID)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", mask_private),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` dataset in ``sf_dir``. Empty input gives empty output."""
    docs = read_dataset(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
