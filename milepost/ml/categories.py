"""Index categorical values by descending frequency, breaking ties by code point.

Spark's ``StringIndexer`` collects every distinct value and breaks ties by UTF-16 order. This
indexer keeps a bounded number of the most frequent values in memory. The rest stay in a lookup
table and are resolved by a join, which avoids skew because none of those values is frequent.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator, Sequence
from itertools import takewhile

from pyspark.ml import Estimator, Model
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count,
    crc32,
    desc,
    from_json,
    get,
    least,
    lit,
    octet_length,
    size,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from milepost.ml.transformers import PersistableStage, make_param
from milepost.operators import running
from milepost.schema import CATEGORICAL_COLUMNS
from milepost.scratch import materialize

# Limits on the number of values kept in memory and on the size of each.
MAX_COMMON_VALUES = 20_000
MAX_COMMON_VALUE_BYTES = 256
VALUES_PER_BUCKET = 8


def index_column(category: str) -> str:
    return f"{category}_idx"


def count_categories(df: DataFrame, category_cols: Sequence[str]) -> DataFrame:
    """Compute ``row_count`` per ``feature`` and ``category`` for all columns in one pass."""
    unpivoted_df = df.unpivot([], list(category_cols), "feature", "category")
    return unpivoted_df.groupBy("feature", "category").agg(
        count("*").alias("row_count")
    )


def with_category_index(counts_df: DataFrame) -> DataFrame:
    """Add a zero-based ``category_index`` within each feature."""
    indexed_df = running.with_preceding_aggregates(
        counts_df,
        ["feature"],
        _frequency_desc_order(),
        category_index=running.total(lit(1)),
    )
    return indexed_df.withColumn("category_index", col("category_index").cast("int"))


def _frequency_desc_order() -> list[Column]:
    return [desc("row_count"), asc("category")]


class CategoryIndexer(Estimator, HasInputCols, PersistableStage):
    """Fits category indices for string columns, which must not contain nulls."""

    inMemory = make_param(
        "inMemory", "how many values to hold in memory", TypeConverters.toInt
    )

    def __init__(
        self,
        *,
        inputCols: Sequence[str] = CATEGORICAL_COLUMNS,
        inMemory: int = MAX_COMMON_VALUES,
    ):
        super().__init__()
        self._set(inputCols=inputCols, inMemory=inMemory)

    def _fit(self, dataset: DataFrame) -> CategoryIndexerModel:
        input_cols = self.getInputCols()
        max_in_memory = self.getOrDefault(self.inMemory)
        counts_df = count_categories(dataset, input_cols)
        short_value = when(
            octet_length("category") <= MAX_COMMON_VALUE_BYTES, col("category")
        )
        top_values = counts_df.orderBy(*_frequency_desc_order()).limit(
            max_in_memory + 1
        )
        top_values = top_values.select(
            "feature", short_value.alias("category")
        ).collect()
        common_rows = list(
            takewhile(lambda row: row.category is not None, top_values[:max_in_memory])
        )
        common_values = [
            [row.category for row in common_rows if row.feature == name]
            for name in input_cols
        ]
        if len(common_rows) == len(top_values):
            return CategoryIndexerModel(
                input_cols, common_values, [len(values) for values in common_values]
            )
        lookup_df = materialize(with_category_index(counts_df).drop("row_count"))
        cardinalities = dict(lookup_df.groupBy("feature").count().collect())
        return CategoryIndexerModel(
            input_cols,
            common_values,
            [cardinalities[name] for name in input_cols],
            lookup_df,
        )


class CategoryIndexerModel(Model, HasInputCols, PersistableStage):
    """Adds ``<column>_idx``. Unseen values get an index equal to the number of fitted values."""

    commonValues = make_param(
        "commonValues", "each column's first values", TypeConverters.toList
    )
    valueCounts = make_param(
        "valueCounts", "each column's number of values", TypeConverters.toListInt
    )

    def __init__(
        self,
        inputCols: Sequence[str] = (),
        commonValues: Sequence[list[str]] = (),
        valueCounts: Sequence[int] = (),
        table: DataFrame | None = None,
    ):
        super().__init__()
        self._set(
            inputCols=inputCols, commonValues=commonValues, valueCounts=valueCounts
        )
        self.table = table

    def partly_held(self) -> dict[str, int]:
        """Return the number of in-memory values for each column that also needs ``table``."""
        return {
            name: len(values)
            for name, values, cardinality in self._columns()
            if len(values) < cardinality
        }

    def _columns(self) -> Iterator[tuple[str, list[str], int]]:
        common_values = self.getOrDefault(self.commonValues)
        cardinalities = self.getOrDefault(self.valueCounts)
        return zip(self.getInputCols(), common_values, cardinalities)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        input_cols = self.getInputCols()
        lookups = [
            _build_lookup(values, cardinality)
            for _, values, cardinality in self._columns()
        ]
        index_exprs = [
            f"_indices[{i}] AS `{index_column(c)}`" for i, c in enumerate(input_cols)
        ]
        indexed_df = dataset.withColumn(
            "_indices", _lookup_indices(input_cols, lookups)
        )
        indexed_df = indexed_df.selectExpr("*", *index_exprs).drop("_indices")
        for name, num_common in self.partly_held().items():
            indexed_df = self._join_rare(indexed_df, name, num_common)
        return indexed_df

    def _join_rare(self, df: DataFrame, input_col: str, num_common: int) -> DataFrame:
        index_col = index_column(input_col)
        rare_df = self.table.filter(
            (col("feature") == input_col) & (col("category_index") >= num_common)
        )
        rare_df = rare_df.select(
            col("category").alias("_key"), col("category_index").alias("_rare")
        )
        # Use a row hash as the join key for rows that are already indexed, to avoid skew.
        row_hash = xxhash64(*df.columns).cast("string")
        join_key = when(col(index_col) < num_common, row_hash).otherwise(col(input_col))
        joined_df = df.withColumn("_key", join_key).join(rare_df, "_key", "left")
        return joined_df.withColumn(index_col, least(index_col, "_rare")).drop(
            "_key", "_rare"
        )

    def write(self) -> SettingsWriter:
        return _IndexWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _IndexReader(cls)


def _build_lookup(values: Sequence[str], default_index: int) -> dict:
    """Build a value-to-index lookup of small hash buckets, since Spark scans maps linearly."""
    buckets = [{} for _ in range(len(values) // VALUES_PER_BUCKET + 1)]
    for index, value in enumerate(values):
        buckets[zlib.crc32(value.encode()) % len(buckets)][value] = index
    return {"buckets": buckets, "otherwise": default_index}


def _lookup_indices(input_cols: Sequence[str], lookups: Sequence[dict]) -> Column:
    """Look up each column's category index and return the indices as an array.

    All columns share one loop. Per-column codegen would exceed the JVM's method size limit for
    compilation.
    """

    def lookup_index(value: Column, lookup: Column) -> Column:
        bucket = (crc32(value) % size(lookup["buckets"])).cast("int")
        index = try_element_at(get(lookup["buckets"], bucket), value)
        return coalesce(index, lookup["otherwise"])

    schema = "array<struct<buckets: array<map<string, double>>, otherwise: double>>"
    return zip_with(
        array(*input_cols), from_json(lit(json.dumps(lookups)), schema), lookup_index
    )


class _IndexWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        if self.instance.partly_held():
            self.instance.table.write.parquet(f"{path}/table")


class _IndexReader(DefaultParamsReader):
    def load(self, path: str) -> CategoryIndexerModel:
        model = super().load(path)
        if model.partly_held():
            model.table = self.sparkSession.read.parquet(f"{path}/table")
        return model
