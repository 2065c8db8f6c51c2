"""Version history shuffles the reports once and is unchanged when skewed keys span tasks."""

from __future__ import annotations

import random
from datetime import timedelta
from uuid import uuid4

from milepost.plans.warehouse import history
from milepost.schema import ACCIDENT_SCHEMA, FEED_SCHEMA
from tests.support import START, make_accident, make_df, make_message


def test_full_reports_are_shuffled_once(spark):
    rng = random.Random(5)
    sc = spark.sparkContext
    job_group = uuid4().hex
    accidents = [
        make_accident(str(n), description=rng.randbytes(5000).hex()) for n in range(200)
    ]
    feed_df = make_df(spark, [make_message(n, str(n)) for n in range(200)], FEED_SCHEMA)
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = history.versions(
            make_df(spark, accidents, ACCIDENT_SCHEMA), feed_df
        ).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage for job in jobs for stage in job.stageIds}
    shuffle_bytes = sum(
        status_store.lastStageAttempt(stage).shuffleWriteBytes() for stage in stage_ids
    )
    assert len(result) == 400 and 0 < shuffle_bytes < 1.5 * 200 * 10_000


def test_skew_handling_produces_same_versions(spark, monkeypatch):
    ids = ["crowded"] * 60 + ["calm"] * 8
    feed = [
        make_message(
            n, accident_id, START + timedelta(minutes=n // 2), severity=1 + n // 3 % 4
        )
        for n, accident_id in enumerate(ids)
    ]
    accidents_df = make_df(
        spark,
        [make_accident("crowded"), make_accident("calm"), make_accident(None)],
        ACCIDENT_SCHEMA,
    )

    def collect_versions() -> list[str]:
        rows = history.versions(
            accidents_df, make_df(spark, feed * 2, FEED_SCHEMA)
        ).collect()
        return sorted(map(repr, rows))

    baseline = collect_versions()
    monkeypatch.setattr(history, "MOST_REPORTS_IN_ONE_TASK", 10)
    assert collect_versions() == baseline and len(baseline) == 3 + 20 + 3
