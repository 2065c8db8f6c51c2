"""Streaming results are independent of micro-batch boundaries, arrival order and restarts."""

from __future__ import annotations

import random
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from milepost.plain_sql import load_query_sql
from milepost.sources.datasets import read_dataset
from milepost.streaming import alerts, counts, dashboard, intake
from milepost.streaming import state as keyed_state
from milepost.streaming.job import StreamJob
from milepost.streaming.tables import MergedTable
from tests.support import (
    START,
    assert_same_rows,
    connect_duckdb,
    make_df,
    to_local_path,
    make_message,
    make_raw_record,
    read_rows,
    write_datasets,
)

JOBS = {
    intake.CleanRaw: intake.stream_clean_raw,
    intake.ValidatedAppend: intake.stream_validated_append,
    intake.LatestReports: intake.stream_upsert_accidents,
    counts.HourlyStateCounts: counts.stream_hourly_state_counts,
    counts.SeverityDistribution: counts.stream_severity_distribution,
    alerts.SeverityEscalations: alerts.stream_severity_escalations,
    alerts.CityBursts: alerts.stream_city_bursts,
}


def inject_failure_after_batch(job: StreamJob, failing_batch_id: int) -> StreamJob:
    """Make a job fail after writing a batch but before committing it to the checkpoint."""
    original_apply = job.apply

    def apply_and_fail(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        if batch_id == failing_batch_id:
            raise InterruptedError("stopped by the test")

    job.apply = apply_and_fail
    return job


@pytest.mark.parametrize("kind", JOBS, ids=lambda kind: kind.name)
def test_stream_matches_sql_despite_reordering_crash_and_restarts(
    workspace, tmp_path, odd_data, kind
):
    dataset = "accidents_raw" if kind is intake.CleanRaw else "accident_feed"
    rows = sorted(read_rows(odd_data, dataset), key=lambda row: row[kind.arrival_order])
    if kind is not intake.CleanRaw:
        random.Random(11).shuffle(rows)
    boundaries = [
        0,
        len(rows) * 6 // 10,
        len(rows) * 8 // 10,
        len(rows) - 25,
        len(rows),
    ]

    input_dir = str(tmp_path / "inbox")
    for index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
        write_datasets(Path(input_dir, str(index)), **{dataset: rows[start:end]})
        if index == 1:
            failing_job = inject_failure_after_batch(kind(workspace), 1)
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                failing_job.follow(input_dir, 3, availableNow=True).awaitTermination()
        kind(workspace).follow(input_dir, 3, availableNow=True).awaitTermination()

    expected = connect_duckdb(odd_data).sql(load_query_sql(JOBS[kind])).to_arrow_table()
    assert_same_rows(kind(workspace).result().toArrow(), expected)


def test_interrupted_replay_resumes_from_checkpoint(spark, workspace, small_data):
    feed_df = read_dataset(spark, small_data, "accident_feed")
    with pytest.raises(StreamingQueryException):
        inject_failure_after_batch(intake.LatestReports(workspace), 1).replay(
            feed_df, batches=4
        )
    job = intake.LatestReports(workspace)
    expected = (
        connect_duckdb(small_data)
        .sql(load_query_sql(intake.stream_upsert_accidents))
        .to_arrow_table()
    )
    assert 0 < job.result().count() < expected.num_rows
    assert_same_rows(job.replay(feed_df, batches=4).toArrow(), expected)
    assert_same_rows(workspace.table("latest_reports").read().toArrow(), expected)
    assert len(list(to_local_path(job.folder).glob("checkpoint/commits/[0-9]*"))) == 4


def test_append_deduplicates_messages_and_writes_one_file_per_state(
    workspace, tmp_path
):
    messages = [make_message(2**60 + n, "a", state="AB"[n % 2]) for n in range(200)]
    input_dir = write_datasets(
        tmp_path / "inbox", accident_feed=messages + messages[:1] * 25_000
    )
    job = intake.ValidatedAppend(workspace)
    job.follow(input_dir, availableNow=True).awaitTermination()
    assert sorted(row.message_id - 2**60 for row in job.result().collect()) == list(
        range(200)
    )
    assert len(job.accepted.read().inputFiles()) == 2


def test_merged_table_compacts_segments_and_ignores_replayed_batches(spark, tmp_path):
    schema = "key int, total bigint"
    table = MergedTable(
        spark,
        str(tmp_path),
        schema,
        lambda df: df.groupBy("key").agg(F.sum("total").alias("total")),
    )
    assert table.read().collect() == []
    for batch_id in (0, 1, 1, 2, 3, 4, 5, 5):
        table.upsert(batch_id, make_df(spark, [(batch_id % 2, 10**batch_id)], schema))
    assert sorted(table.read().collect()) == [(0, 10_101), (1, 101_010)]
    active_files = {to_local_path(file) for file in table.read().inputFiles()}
    assert {file.parent.name for file in active_files} == {
        "2",
        "4",
    } and active_files == {*tmp_path.glob("*/*.parquet")}


def count_rows_scanned(spark, stage_ids: set[int]) -> int:
    """Return the number of rows the given stages read from files, using Spark task metrics."""
    jvm_sc = spark.sparkContext._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage).inputRecords()
        for stage in stage_ids
    )


@pytest.mark.parametrize(
    "kind",
    [
        intake.CleanRaw,
        counts.SeverityDistribution,
        alerts.SeverityEscalations,
        alerts.CityBursts,
    ],
    ids=lambda kind: kind.name,
)
def test_micro_batch_does_not_rescan_history(spark, workspace, tmp_path, kind):
    def ingest_and_count_scanned(batch_name: str, indices: range) -> int:
        if kind is intake.CleanRaw:
            datasets = {
                "accidents_raw": [make_raw_record(n, str(n % 300)) for n in indices]
            }
        else:
            timestamps = {n: START + timedelta(n) for n in indices}
            datasets = {
                "accident_feed": [
                    make_message(n, str(n % 300), ts, start_time=ts)
                    for n, ts in timestamps.items()
                ]
            }
        write_datasets(tmp_path / "inbox" / batch_name, **datasets)
        query = kind(workspace).follow(
            str(tmp_path / "inbox"), state_partitions=2, availableNow=True
        )
        query.awaitTermination()
        tracker = spark.sparkContext.statusTracker()
        job_ids = tracker.getJobIdsForGroup(str(query.runId))
        return count_rows_scanned(
            spark,
            {
                stage
                for job_id in job_ids
                for stage in tracker.getJobInfo(job_id).stageIds
            },
        )

    # Every second batch also compacts the result's segments, so measure the third batch.
    assert (
        ingest_and_count_scanned("first", range(150))
        + ingest_and_count_scanned("second", range(150, 300))
        >= 300
    )
    assert 0 < ingest_and_count_scanned("news", range(601, 700, 49)) < 50
    state_dirs = to_local_path(kind(workspace).folder).glob("checkpoint/state/0/[0-9]*")
    assert (
        len(list(state_dirs)) == 2
        and spark.conf.get("spark.sql.shuffle.partitions") == "8"
    )


def test_keys_are_bucketed_into_fixed_number_of_state_groups(
    workspace, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_state, "STATE_GROUPS", 4, raising=False)
    cities = ['a "b", \\c', "", "null", "Ünï\n😀"]
    feed = [
        make_message(
            2**60 + n,
            str(n % 70),
            city=cities[n % 4],
            start_time=START + timedelta(n // 20),
        )
        for n in range(200)
    ]
    job = alerts.CityBursts(workspace)
    query = job.follow(
        write_datasets(tmp_path / "inbox", accident_feed=feed), 2, availableNow=True
    )
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsTotal == 4
    result = job.result().select("city", "accident_count", "report_count").collect()
    assert sorted(result) == sorted((city, 5, 5) for city in cities * 10)


def test_dashboard_applies_revisions_after_crash(spark, workspace, tmp_path):
    input_dir = tmp_path / "inbox"
    later_time = START + timedelta(hours=1)
    first_batch = [
        make_message(1, "a", later_time, severity=4),
        make_message(2, "b"),
        make_message(3, None),
    ]
    write_datasets(input_dir / "0", accident_feed=first_batch)
    failing_job = inject_failure_after_batch(dashboard.RefreshDashboard(workspace), 0)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        failing_job.follow(str(input_dir), availableNow=True).awaitTermination()

    second_batch = [
        make_message(4, "a", severity=1),
        make_message(5, "b", later_time, severity=4, state="BB"),
        *first_batch,
    ]
    write_datasets(input_dir / "1", accident_feed=second_batch)
    job = dashboard.RefreshDashboard(workspace)
    job.follow(str(input_dir), availableNow=True).awaitTermination()
    assert sorted(job.result().collect()) == [
        ("q4", 1, "Easton", "AA", 1, None),
        ("q4", 2, "Easton", "BB", 1, None),
        ("q5", 1, "8", None, 2, None),
        ("q7", 1, "4", None, 2, 100.0),
    ]
    assert spark.read.parquet(workspace.path("quarantine/corrections")).count() == 1
