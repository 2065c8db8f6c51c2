"""Per-key streaming state backed by Spark's state store."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    isnull,
    pmod,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from milepost.operators.dedup import keep_first
from milepost.shipping import ship_library

STATE_COLUMN = "remembered"

# Spark builds several pandas DataFrames per group of a stateful function, which costs far more
# than processing a single key, so keys are hashed into shared groups. Changing the number of
# groups invalidates existing checkpoints.
STATE_GROUPS = 2**13

# A worker buffers all state updates until its function has emitted a full Arrow batch of rows.
STATE_BYTES_PER_ROW = 2**10
GROUP_OVERHEAD_BYTES = 2**14

KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}

Fact = tuple[int, ...]
Rule = Callable[[tuple, list[Fact]], Iterable[Fact]]


def with_running_state(stream_df: DataFrame, key: str, agg_expr: Column) -> DataFrame:
    """Append a state row for each key in a batch, holding ``agg_expr`` over all batches so far.

    Streaming aggregations pre-aggregate before the shuffle, so a hot key does not overload a
    single task, and only the key and one value are shuffled and stored.
    """
    state_df = stream_df.groupBy(key).agg(agg_expr.alias(STATE_COLUMN))
    return stream_df.unionByName(state_df, allowMissingColumns=True)


def split_rows_and_state(batch_df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split a materialized ``with_running_state`` batch into data rows and state rows."""
    is_data_row = isnull(STATE_COLUMN)
    return batch_df.where(is_data_row).drop(STATE_COLUMN), batch_df.where(
        ~is_data_row
    ).select(key, STATE_COLUMN)


def with_delivery_counts(messages: DataFrame) -> DataFrame:
    return with_running_state(messages, "message_id", count("*"))


def deduplicate_deliveries(batch_df: DataFrame) -> DataFrame:
    """Deduplicate a ``with_delivery_counts`` batch and drop messages seen in earlier batches."""
    messages, counts_df = split_rows_and_state(batch_df, "message_id")
    deduplicated_df = keep_first(
        messages, ["message_id"], ["message_id"], **{STATE_COLUMN: count("*")}
    )
    return deduplicated_df.join(counts_df, counts_df.columns, "left_semi").select(
        messages.columns
    )


def stream_keyed_changes(
    facts_df: DataFrame, keys: Sequence[str], condense: Rule, derive: Rule
) -> DataFrame:
    """Stream a changelog of per-key results: ``keys``, a ``result``, and its ``change`` in count.

    Each row of ``facts_df`` has the key columns and a ``fact``, an array of integers. Given a
    key's sorted, distinct facts, ``condense`` keeps those that can still affect the results, and
    ``derive`` computes the results from them. Facts are also compacted before the shuffle to
    reduce skew from hot keys. Keys are hashed into ``STATE_GROUPS`` groups, and each batch
    accesses only the groups that contain its keys.
    """
    ship_library(facts_df.sparkSession)
    key_schema = facts_df.select(*keys).schema.toNullable()
    json_df = facts_df.select(
        to_json(struct(*keys), KEEP_NULLS_OPTIONS).alias("key"),
        to_json(col("fact").cast("array<bigint>")).alias("fact"),
    )
    compacted_df = json_df.mapInArrow(
        partial(_compact_batches, condense), json_df.schema
    )
    grouped = compacted_df.withColumn(
        "group", pmod(xxhash64("key"), STATE_GROUPS)
    ).groupBy("group")
    changes_df = grouped.applyInPandasWithState(
        partial(_update_state, condense, derive),
        "key string, result array<bigint>, change bigint",
        "facts_by_key string",
        "update",
        GroupStateTimeout.NoTimeout,
    )
    changes_df = changes_df.where("change != 0").withColumn(
        "key", from_json("key", key_schema)
    )
    return changes_df.select("key.*", "result", "change")


def _parse_key(key: str) -> tuple:
    return tuple(json.loads(key).values())


def _compact_batches(
    condense: Rule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows_by_key = defaultdict(dict)
        for row_index, (key, fact) in enumerate(zip(*batch.to_pydict().values())):
            rows_by_key[_parse_key(key)][tuple(json.loads(fact))] = row_index
        row_indices = [
            row_by_fact[fact]
            for key, row_by_fact in rows_by_key.items()
            for fact in condense(key, sorted(row_by_fact))
        ]
        yield batch.take(row_indices)


def _update_state(
    condense: Rule,
    derive: Rule,
    _: tuple,
    arrived: Iterator[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    facts_by_key = json.loads(state.get[0]) if state.exists else {}
    previous_by_key = {}
    for pdf in arrived:
        new_facts_by_key = defaultdict(set)
        for key, fact in zip(pdf["key"].tolist(), pdf["fact"].tolist()):
            new_facts_by_key[key].add(tuple(json.loads(fact)))
        for key, new_facts in new_facts_by_key.items():
            existing_facts = [tuple(fact) for fact in facts_by_key.get(key, ())]
            key_values, _ = previous_by_key.setdefault(
                key, (_parse_key(key), existing_facts)
            )
            facts_by_key[key] = list(
                condense(key_values, sorted(new_facts.union(existing_facts)))
            )
    output_rows = []
    for key, (key_values, previous_facts) in previous_by_key.items():
        deltas = Counter(derive(key_values, facts_by_key[key]))
        deltas.subtract(derive(key_values, previous_facts))
        output_rows += [
            (key, list(result), delta) for result, delta in deltas.items() if delta
        ]
    state_json = json.dumps(facts_by_key, separators=(",", ":"))
    state.update((state_json,))
    # Pad with no-op rows so the worker flushes its state updates even when results are rare.
    min_rows = (GROUP_OVERHEAD_BYTES + len(state_json)) // STATE_BYTES_PER_ROW
    output_rows += [(None, None, 0)] * (min_rows - len(output_rows))
    yield pd.DataFrame(output_rows, columns=["key", "result", "change"])
