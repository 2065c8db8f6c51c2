"""Join a corpus to a lookup table when the join key may be heavily skewed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from milepost.llm.runtime import unique_column_name
from milepost.scratch import materialize

BROADCAST_BYTES = 2**24
BYTES_PER_FIELD = 16
ROWS_PER_SALT = 2**15
MAX_SALTED_KEYS = 2**15


def lookup_join(
    df: DataFrame, key: Column, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Add struct ``output_col``: the ``lookup_df`` row whose first column equals ``key``, or null.

    ``lookup_df`` should be materialized, with a flat schema and one row per key. It is broadcast if
    its estimated size is at most ``BROADCAST_BYTES``, which avoids shuffling ``df``. Otherwise both
    sides are shuffled, and hot keys are salted in proportion to their row counts.
    """
    key_col = unique_column_name(df, "key")
    df = df.withColumn(key_col, key).drop(output_col)
    entries_df = lookup_df.select(
        col(lookup_df.columns[0]).alias(key_col), struct("*").alias(output_col)
    )
    if _estimate_size_bytes(lookup_df) <= BROADCAST_BYTES:
        return df.join(broadcast(entries_df), key_col, "left").drop(key_col)
    return _salted_join(df, entries_df, key_col).drop(key_col)


def _estimate_size_bytes(df: DataFrame) -> int:
    row_size = lit(BYTES_PER_FIELD * len(df.columns))
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            row_size += coalesce(octet_length(name), lit(0))
    return df.agg(F.sum(row_size)).first()[0] or 0


def _salted_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left join on ``key``, salting the most frequent keys to reduce skew.

    Any hot key left unsalted accounts for at most ``1 / MAX_SALTED_KEYS`` of the rows.
    """
    salt_col = unique_column_name(df, "salt")
    salt_counts_df = df.groupBy(key).agg(
        ceil(count("*") / ROWS_PER_SALT).alias(salt_col)
    )
    hot_keys_df = (
        salt_counts_df.filter(col(salt_col) > 1)
        .orderBy(desc(salt_col), key)
        .limit(MAX_SALTED_KEYS)
    )
    hot_keys_df = broadcast(materialize(hot_keys_df))
    num_salts = coalesce(salt_col, lit(1))
    partition_id = spark_partition_id()
    row_salt = when(col(key).isNull(), partition_id).otherwise(partition_id % num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    df = df.join(hot_keys_df, key, "left").withColumn(salt_col, row_salt)
    lookup_df = lookup_df.join(hot_keys_df, key, "left").withColumn(salt_col, all_salts)
    return df.join(lookup_df, [key, salt_col], "left").drop(salt_col)
