"""The feature vector: 10 category indices, 7 time values, 3 coordinates, 8 measures, 13 flags."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.sql import DataFrame

from milepost.ml.categories import CategoryIndexer, index_column
from milepost.ml.frame import FeatureColumns
from milepost.ml.transformers import (
    LOCATION_FEATURES,
    TIME_FEATURES,
    CyclicalTimeEncoder,
    EcefEncoder,
    MissingValueImputer,
    ScorableRowFilter,
)
from milepost.ml.vectors import ScaledVectorAssembler, UnitVarianceScaler


def feature_names(columns: FeatureColumns) -> list[str]:
    return [
        *columns.categories,
        *TIME_FEATURES,
        *LOCATION_FEATURES,
        *columns.measures,
        *columns.flags,
    ]


def build_stateless_stages(
    columns: FeatureColumns, scaled: bool = True
) -> list[Transformer]:
    """Build the stages that transform each row independently and so cannot cause data leakage."""
    imputer = MissingValueImputer(
        categoryCols=columns.categories,
        measureCols=columns.measures,
        flagCols=columns.flags,
        finiteOnly=scaled,
    )
    return [imputer, CyclicalTimeEncoder(), EcefEncoder()]


def build_feature_pipeline(columns: FeatureColumns, scaled: bool = True) -> Pipeline:
    """Build the pipeline that follows ``build_stateless_stages`` and outputs ``features``.

    Rows without a timestamp or finite coordinates are dropped, but only after they have
    contributed to the category indices.
    """
    input_cols = [
        index_column(c) if c in columns.categories else c
        for c in feature_names(columns)
    ]
    indexers = (
        [CategoryIndexer(inputCols=columns.categories)] if columns.categories else []
    )
    scaler = UnitVarianceScaler(
        inputCols=input_cols, indexCols=list(map(index_column, columns.categories))
    )
    vector_stage = scaler if scaled else ScaledVectorAssembler(inputCols=input_cols)
    return Pipeline(stages=[*indexers, ScorableRowFilter(), vector_stage])


def fit_features(df: DataFrame, scaled: bool = True) -> PipelineModel:
    """Fit all feature stages. If ``scaled``, scale to unit variance without centring."""
    columns = FeatureColumns.found_in(df)
    stages = [
        *build_stateless_stages(columns, scaled),
        *build_feature_pipeline(columns, scaled).getStages(),
    ]
    return Pipeline(stages=stages).fit(df)
