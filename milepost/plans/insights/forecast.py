"""Daily accident forecasts per state, for staffing.

A single state has too few accidents to estimate weekly and yearly seasonality, so the forecast is
top-down. The national total is forecast from its recent level, the day of the week and the same
weeks in prior years, then allocated to states by their share of the last year's accidents.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    isnotnull,
    lit,
    posexplode,
    to_date,
    when,
    zeroifnull,
)

from milepost.operators.counting import count_by
from milepost.scratch import materialize, scratch_scope
from milepost.sources.datasets import read_dataset
from milepost.workspace import Workspace

FORECAST_TABLE = "accident_forecast"

# Window lengths in days, each a whole number of weeks.
WEEK, RECENT, SEASON, YEAR = 7, 56, 28, 364
HISTORY_DAYS = 10 * YEAR


def national_forecast(history: np.ndarray, days: int) -> np.ndarray:
    """Forecast the next ``days`` counts from the previous ``HISTORY_DAYS`` counts, oldest first."""
    weekday_totals = history.reshape(-1, WEEK).sum(axis=0) + 1
    prefix_sums = np.concatenate([[0], np.cumsum(history)])
    prior_origins = np.arange(YEAR, HISTORY_DAYS, YEAR)[:, None]
    offsets = np.arange(days)

    def sum_window_means(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Sum prior years' window means, adding 1 to shrink ratios towards 1 on sparse data."""
        end = np.minimum(end, HISTORY_DAYS)
        has_history = prefix_sums[prior_origins - RECENT] > 0
        return (
            has_history * (prefix_sums[end] - prefix_sums[start]) / (end - start)
        ).sum(axis=0) + 1

    midpoints = prior_origins + offsets % YEAR
    seasonal_level = sum_window_means(midpoints - SEASON // 2, midpoints + SEASON // 2)
    seasonal_factor = seasonal_level / sum_window_means(
        prior_origins - RECENT, prior_origins
    )
    return (
        history[-RECENT:].mean()
        * seasonal_factor
        * (weekday_totals / weekday_totals.mean())[offsets % WEEK]
    )


def forecast(
    accidents: DataFrame, first_day: date | None = None, days: int = 28
) -> DataFrame:
    """Forecast ``days`` days from ``first_day`` using earlier data, for each state in that data.

    Defaults to the final days of the data, so the forecast can be backtested against
    ``actual_count`` and a seasonal naive ``baseline_count``: the count for the same weekday in the
    week before ``first_day``.
    """
    valid_df = accidents.filter(isnotnull("state"))
    daily = materialize(count_by(valid_df, "state", to_date("start_time").alias("day")))
    if first_day is None:
        first_day = (daily.agg(F.max("day")).first()[0] or date.today()) - timedelta(
            days - 1
        )
    daily = daily.withColumn("ahead", datediff("day", lit(first_day))).drop("day")
    offset = col("ahead")
    count = col("accident_count")

    history = np.zeros(HISTORY_DAYS)
    by_day = daily.filter(offset.between(-HISTORY_DAYS, -1)).groupBy(offset)
    for day, total in by_day.agg(F.sum(count)).collect():
        history[day] = total
    share = F.sum(when(offset >= -YEAR, count).otherwise(0)) / max(
        history[-YEAR:].sum(), 1.0
    )
    state_shares = daily.filter(offset < 0).groupBy("state").agg(share.alias("share"))
    national_totals = lit(national_forecast(history, days).tolist())
    baseline = daily.selectExpr(
        "state", "ahead AS weekday", "accident_count AS baseline"
    )
    return (
        state_shares.select("*", posexplode(national_totals).alias("ahead", "total"))
        .join(daily, ["state", "ahead"], "left")
        .withColumn("weekday", offset % WEEK - WEEK)
        .join(baseline, ["state", "weekday"], "left")
        .select(
            "state",
            date_add(lit(first_day), offset).alias("forecast_date"),
            zeroifnull(count).alias("actual_count"),
            zeroifnull("baseline").alias("baseline_count"),
            (col("share") * col("total")).alias("forecast_count"),
        )
    )


def forecast_daily_accidents(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    first_day: date | None = None,
    days: int = 28,
) -> DataFrame:
    """Compute and save daily forecasts per state, by default for the last four weeks of data."""
    table = (workspace or Workspace.fresh(spark)).table(FORECAST_TABLE)
    with scratch_scope(spark):
        return table.store(
            forecast(read_dataset(spark, data_dir, "accidents"), first_day, days)
        )
