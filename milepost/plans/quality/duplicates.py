"""Detection of duplicate reports and city name variants, which inflate or split counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collate,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    first,
    isnotnull,
    posexplode,
    size,
    sort_array,
    struct,
)

from milepost.functions.geo import has_valid_start_coordinates
from milepost.functions.numbers import percent
from milepost.functions.text import strip
from milepost.operators.counting import count_by
from milepost.operators.dedup import keep_first
from milepost.operators.joins import join_skewed
from milepost.schema import TIME_AND_LOCATION_COLUMNS
from milepost.scratch import materialize
from milepost.sources.datasets import read_dataset


def _filter_known_locations(accidents: DataFrame) -> DataFrame:
    """Keep rows with valid start coordinates, excluding the unknown-location placeholder (0, 0)."""
    is_known = (col("start_lat") != 0) | (col("start_lng") != 0)
    return accidents.filter(has_valid_start_coordinates() & is_known)


def find_duplicate_reports(accidents: DataFrame) -> DataFrame:
    """Return reports that share a start time and location with a report that has a smaller id.

    ``first_id`` is the smallest id in each group of duplicates.
    """
    report_columns = ("id", "source", "severity")
    reports = _filter_known_locations(accidents).select(
        *TIME_AND_LOCATION_COLUMNS, *report_columns
    )
    first_reports = keep_first(
        reports, TIME_AND_LOCATION_COLUMNS, ["id"], report_count=count("*")
    )
    duplicate_groups = first_reports.filter(col("report_count") > 1).withColumnsRenamed(
        {name: f"first_{name}" for name in report_columns}
    )
    matched = join_skewed(
        reports,
        materialize(duplicate_groups),
        TIME_AND_LOCATION_COLUMNS,
        size="report_count",
    )
    return matched.filter(col("id") != col("first_id")).drop(*TIME_AND_LOCATION_COLUMNS)


def duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate reports, each joined to the first report of the same accident."""
    return find_duplicate_reports(read_dataset(spark, data_dir, "accidents"))


def source_severity_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise severity agreement between providers, as an indicator of label noise.

    Reports with the same start time and location are treated as one accident, counted once per
    provider pair. Each provider's rating is the maximum severity it reported. ``mean_difference``
    is the mean of the ``source_b`` rating minus the ``source_a`` rating.
    """
    reports = _filter_known_locations(read_dataset(spark, data_dir, "accidents"))
    ratings = reports.groupBy(*TIME_AND_LOCATION_COLUMNS, "source").agg(
        F.max("severity").alias("severity")
    )
    # The collected array is bounded: one rating per provider, regardless of the report count.
    sorted_ratings = sort_array(collect_list(struct("source", "severity"))).alias(
        "ratings"
    )
    remaining_ratings = F.slice("ratings", col("place") + 2, size("ratings"))
    pairs = (
        ratings.groupBy(*TIME_AND_LOCATION_COLUMNS)
        .agg(sorted_ratings)
        .select("ratings", posexplode("ratings").alias("place", "a"))
        .select("a", explode(remaining_ratings).alias("b"))
    )
    severity_diff = col("b.severity").cast("long") - col("a.severity")
    return pairs.groupBy(
        *(col(f"{side}.source").alias(f"source_{side}") for side in "ab")
    ).agg(
        count("*").alias("pair_count"),
        percent(count_if(severity_diff == 0), count("*")).alias("agreement_pct"),
        avg(severity_diff).alias("mean_difference"),
    )


def city_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find city names that differ from the canonical name only in case, padding or Unicode form.

    The canonical name (``usual_city``) is the most frequent spelling in the state. Accidents are
    counted first, so each window partition holds only one row per spelling.
    """
    accidents = read_dataset(spark, data_dir, "accidents").filter(isnotnull("city"))
    city_key = collate(strip(col("city")), "UNICODE_CI")
    window = Window.partitionBy("state", city_key).orderBy(
        desc("accident_count"), "city"
    )
    spelling_counts = count_by(accidents, "state", "city")
    with_canonical = spelling_counts.withColumn(
        "usual_city", first("city").over(window)
    )
    return with_canonical.filter(col("city") != col("usual_city"))
