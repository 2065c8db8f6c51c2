"""Compare operators with plain Python on skewed input whose hot key spans several tasks."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from milepost.operators import running
from milepost.operators.columns import require_columns, create_literal_df
from milepost.operators.components import with_components
from milepost.operators.counting import top_n, with_percentage
from milepost.operators.dedup import keep_first, keep_last
from milepost.operators.itemsets import aggregate_itemsets
from milepost.operators.metrics import overall_metrics
from milepost.operators.ordered import exact_percentiles, peak_overlap
from tests.support import make_df, find_connected_components, get_physical_plan

pytestmark = pytest.mark.usefixtures("many_tasks")

KEYS = ["hot"] * 12 + ["a", "b", "", None, None, None]


def test_dedup_keeps_first_or_last_row_per_key(spark):
    rows = [
        ("a", 2, "x"),
        ("a", 1, None),
        ("a", 3, "z"),
        (None, 5, "p"),
        (None, 4, "q"),
    ]
    input_df = make_df(spark, rows, "key string, place int, value string")
    first_df = keep_first(input_df, ["key"], ["place"], copies=F.count("*"))
    assert set(first_df.collect()) == {("a", 1, None, 3), (None, 4, "q", 2)}
    assert set(keep_last(input_df, ["key"], ["place"]).collect()) == {
        ("a", 3, "z"),
        (None, 5, "p"),
    }
    assert "partial_min_by" in get_physical_plan(first_df)


def test_require_columns_reports_all_missing_columns(spark):
    with pytest.raises(ValueError, match="severity, start_lat"):
        require_columns(spark.range(1), ["id", "severity", "start_lat"])


def test_literal_df_preserves_nulls_and_types(spark):
    schema = "name string, size bigint, scores array<double>"
    rows = [("a", 1, [0.5]), (None, None, [])]
    assert create_literal_df(spark, rows, schema).collect() == rows
    assert (
        create_literal_df(spark, [], schema).dtypes
        == create_literal_df(spark, rows, schema).dtypes
    )


def test_percentages_round_independently_and_ties_follow_sort_order(spark):
    counts_df = make_df(
        spark, [("c", 2), ("a", 2), ("b", 2)], "key string, accident_count bigint"
    )
    top_df = top_n(with_percentage(counts_df), [desc("accident_count"), "key"], 2)
    assert top_df.collect() == [(1, "a", 2, 33.33), (2, "b", 2, 33.33)]


def test_running_aggregates_carry_across_partitions(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(KEYS), n, rng.choice([None, rng.randrange(-99, 99)]))
        for n in range(900)
    ]
    result_df = running.with_preceding_aggregates(
        make_df(spark, rows, "key string, place int, value int"),
        ["key"],
        [desc("place")],
        total=running.total("value"),
        least=running.running_min("value"),
        greatest=running.running_max("value"),
    )
    expected, values_by_key = set(), defaultdict(list)
    for key, position, value in reversed(rows):
        preceding = values_by_key[key]
        expected.add(
            (
                key,
                position,
                value,
                sum(preceding),
                min(preceding, default=None),
                max(preceding, default=None),
            )
        )
        preceding += [] if value is None else [value]
    assert set(result_df.collect()) == expected
    hot_key_rows = (
        result_df.select("*", spark_partition_id().alias("task"))
        .filter("key = 'hot'")
        .collect()
    )
    assert (
        max(Counter(row.task for row in hot_key_rows).values()) < len(hot_key_rows) / 4
    )


def test_exact_percentiles(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice(KEYS), rng.choice([7, rng.randrange(500)])) for _ in range(1500)
    ]
    rows.append(("alone", 3))
    result_df = exact_percentiles(
        make_df(spark, rows, "key string, v long"), ["key"], "v", [1, 50, 100]
    )
    assert result_df.count() == len({key for key, _ in rows})
    for key, count, mean, *percentiles in result_df.collect():
        values = sorted(value for row_key, value in rows if row_key == key)
        assert (count, mean) == (len(values), pytest.approx(sum(values) / len(values)))
        assert percentiles == [values[(pct * count - 1) // 100] for pct in (1, 50, 100)]


def test_peak_overlap(spark):
    rng = random.Random(3)
    starts = [rng.randrange(300) for _ in range(600)]
    rows = [
        (rng.choice(KEYS), start, start + rng.choice([1, 5, 400])) for start in starts
    ]
    rows += [("relay", 0, 5), ("relay", 5, 9)]
    expected = set()
    for key in {row[0] for row in rows}:
        intervals = [(start, end) for row_key, start, end in rows if row_key == key]
        overlaps = {
            ts: sum(start <= ts < end for start, end in intervals)
            for ts, _ in sorted(intervals)
        }
        expected.add(
            (
                key,
                len(intervals),
                max(overlaps.values()),
                max(overlaps, key=overlaps.get),
            )
        )
    result_df = peak_overlap(
        make_df(spark, rows, "key string, a int, b int"), ["key"], "a", "b"
    )
    assert set(result_df.collect()) == expected


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(5)
    edges = [(n, n + 1) for n in range(300)] + [(400, n) for n in range(400, 600)]
    edges += [
        (rng.randrange(700, 1000), rng.randrange(700, 1000)) for _ in range(140)
    ] * 2
    nodes_df = spark.range(1000).toDF("node")
    components = defaultdict(set)
    edges_df = make_df(spark, edges, "node long, other long")
    for node, component_id in with_components(nodes_df, edges_df).collect():
        components[component_id].add(node)
    assert set(map(frozenset, components.values())) == find_connected_components(
        range(1000), edges
    )


def test_itemset_counts(spark):
    rng = random.Random(6)
    names = list("hgfedcba")
    rows = [tuple(rng.choice([True, False, None]) for _ in names) for _ in range(200)]
    expected = Counter()
    for row in rows:
        items = sorted(name for name, present in zip(names, row) if present)
        expected.update(
            itemset for n in range(len(items) + 1) for itemset in combinations(items, n)
        )
    input_df = make_df(spark, rows, ", ".join(f"{name} boolean" for name in names))
    result_df = aggregate_itemsets(
        input_df, {name: col(name) for name in names}, F.count("*").alias("n")
    )
    assert {tuple(row.factors): row.n for row in result_df.collect()} == expected


def test_metrics_match_spark_ml_evaluator(spark):
    rng = random.Random(7)
    pairs = [
        (rng.choice([0.0, 1.0, 1.0, 2.0]), rng.choice([1.0, 2.0, 3.0]))
        for _ in range(500)
    ]
    predictions_df = make_df(spark, pairs, "label double, prediction double")
    result = overall_metrics(predictions_df).first()
    for metric in ("accuracy", "f1"):
        expected = MulticlassClassificationEvaluator(metricName=metric).evaluate(
            predictions_df
        )
        assert result[metric] == pytest.approx(expected)
