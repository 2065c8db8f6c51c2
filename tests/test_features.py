from __future__ import annotations

import math
from datetime import datetime

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from milepost.ml.categories import CategoryIndexer, CategoryIndexerModel
from milepost.ml.features import fit_features
from milepost.ml.splits import with_random_split
from milepost.ml.transformers import TIME_FEATURES, CyclicalTimeEncoder, EcefEncoder
from milepost.schema import ACCIDENT_SCHEMA, CATEGORICAL_COLUMNS
from tests.support import make_accident, make_df


def test_cyclical_encoder_wraps_at_last_value_unless_true_periods_is_set(
    spark, tmp_path
):
    df = make_df(
        spark,
        zip([datetime(2021, 1, 1), datetime(2021, 12, 31, 23)]),
        "at timestamp_ntz",
    )
    first, last = (
        CyclicalTimeEncoder().setInputCol("at").transform(df).drop("at").collect()
    )
    assert first.__fields__ == list(TIME_FEATURES)
    assert tuple(last) == pytest.approx(tuple(first), abs=1e-12)

    CyclicalTimeEncoder(inputCol="at", truePeriods=True).save(str(tmp_path / "step"))
    _, last = CyclicalTimeEncoder.load(str(tmp_path / "step")).transform(df).collect()
    assert (last.month_sin, last.hour_sin) == pytest.approx(
        (-0.5, -math.sin(math.tau / 24))
    )
    with pytest.raises(AnalysisException, match="already exists"):
        CyclicalTimeEncoder().save(str(tmp_path / "step"))


def test_ecef_encoder_persists_column_params(spark, tmp_path):
    EcefEncoder(latCol="north").setLngCol("east").save(str(tmp_path / "step"))
    loaded = EcefEncoder.load(str(tmp_path / "step"))
    assert (loaded.getLatCol(), loaded.getLngCol()) == ("north", "east")
    row = loaded.transform(
        make_df(spark, [(0.0, 0.0)], "north double, east double")
    ).first()
    assert (row.ecef_x, row.ecef_y, row.ecef_z) == (6378137.0, 0.0, 0.0)


@pytest.mark.parametrize("in_memory", [0, 3, 1000])
def test_category_indices_are_independent_of_in_memory_limit(
    spark, tmp_path, in_memory
):
    categories = [
        "b",
        "",
        "～",
        "\U0001f697",
        "x" * 300,
        *(f"z{n:02}" for n in range(40)),
    ]
    values = ["b"] * 5 + categories[:4] * 2 + categories[:5] + categories
    train_df = make_df(
        spark, [(value, "same") for value in values], "a string, b string"
    )
    CategoryIndexer(inputCols=["a", "b"], inMemory=in_memory).fit(train_df).save(
        str(tmp_path / "step")
    )
    test_df = make_df(
        spark, [(value, value) for value in [*categories, "same"]], "a string, b string"
    )
    indexed_df = CategoryIndexerModel.load(str(tmp_path / "step")).transform(test_df)
    assert indexed_df.columns == ["a", "b", "a_idx", "b_idx"]
    assert sorted(indexed_df.select("a_idx", "a", "b_idx").collect()) == [
        *((index, value, 1) for index, value in enumerate(categories)),
        (len(categories), "same", 0),
    ]


@pytest.mark.parametrize("dropped", [[], ["id"]])
def test_random_split_is_independent_of_partitioning_and_labels(
    spark, small_data, dropped
):
    accidents_df = spark.read.parquet(f"{small_data}/accidents.parquet").drop(*dropped)

    def get_splits(df, **kwargs):
        return sorted(
            with_random_split(df, **kwargs).select("start_lat", "split").collect()
        )

    shuffled_df = accidents_df.repartition(5).withColumn(
        "severity", 5 - accidents_df.severity
    )
    assert (
        get_splits(shuffled_df)
        == get_splits(accidents_df)
        != get_splits(accidents_df, seed=18)
    )


def test_fitting_scaler_looks_up_categories_once(spark, monkeypatch):
    accidents = [
        make_accident(str(n), source=source) for n, source in enumerate("aaabbc")
    ]
    df = make_df(spark, accidents, ACCIDENT_SCHEMA).repartition(2)
    plans, original_first = [], type(df).first

    def spy_first(summary_df):
        plans.append(summary_df._jdf.queryExecution().optimizedPlan().toJSON())
        return original_first(summary_df)

    monkeypatch.setattr(type(df), "first", spy_first)
    scaled = fit_features(df).transform(df).orderBy("id").collect()
    assert sum("Crc32" in plan for plan in plans) == 1
    indices = np.array([0, 0, 0, 1, 1, 2])
    source_pos = CATEGORICAL_COLUMNS.index("source")
    assert [row.features[source_pos] for row in scaled] == pytest.approx(
        indices / indices.std(ddof=1)
    )
