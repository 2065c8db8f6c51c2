"""Scoring, feature importance and backtests for the standard random forest (40 trees, depth 10)."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_json, when

from milepost.functions.severity import has_valid_severity
from milepost.ml.families import random_forest
from milepost.ml.features import feature_names
from milepost.ml.frame import (
    FeatureColumns,
    get_examples,
    is_scorable,
    get_labelled_rows,
)
from milepost.ml.scoring import save_model, score_reports
from milepost.ml.training import NothingToLearn, fit_model
from milepost.operators.columns import create_literal_df
from milepost.plans.training.stage import Quality
from milepost.scratch import materialize
from milepost.sources.csv_files import write_csv
from milepost.sources.datasets import read_dataset
from milepost.workspace import Workspace

SCORING_MODEL_NAME = "severity_forest"
SCORES_SCHEMA = (
    "message_id bigint, label double, prediction double, probabilities array<double>"
)


def fit_standard_forest(accidents: DataFrame) -> PipelineModel:
    return fit_model(get_labelled_rows(accidents), random_forest())


def score_messages(model: PipelineModel, messages: DataFrame) -> DataFrame:
    """Score each distinct message that has a time and location. Severity is never a feature."""
    label = when(has_valid_severity(), col("severity") - 1.0).alias("label")
    inputs = messages.select(
        "message_id", label, *FeatureColumns.found_in(messages).inputs()
    )
    scored = score_reports(model, inputs.filter(is_scorable()).distinct())
    return scored.select("message_id", "label", "prediction", "probabilities")


def score_with_saved_model(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Train, save and reload the random forest, then score the feed and write the predictions."""
    workspace = workspace or Workspace.fresh(spark)
    try:
        trained_model = fit_standard_forest(read_dataset(spark, data_dir, "accidents"))
    except NothingToLearn:
        return create_literal_df(spark, [], SCORES_SCHEMA)
    loaded_model = PipelineModel.load(
        save_model(workspace, SCORING_MODEL_NAME, trained_model)
    )
    feed = read_dataset(spark, data_dir, "accident_feed")
    predictions = materialize(score_messages(loaded_model, feed))
    if not score_messages(trained_model, feed).subtract(predictions).isEmpty():
        raise RuntimeError("The saved model doesn't predict as the original does")
    serialized = predictions.withColumn("probabilities", to_json("probabilities"))
    write_csv(serialized, workspace.path("results", "feed_predictions"))
    return predictions


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their normalized Gini importance in the random forest."""
    accidents = read_dataset(spark, data_dir, "accidents")
    names = feature_names(FeatureColumns.found_in(accidents))
    try:
        importances = (
            fit_standard_forest(accidents)
            .stages[-1]
            .featureImportances.toArray()
            .tolist()
        )
    except NothingToLearn:
        importances = []
    ranked_indices = sorted(range(len(importances)), key=lambda i: -importances[i])
    return create_literal_df(
        spark,
        [
            (names[i], i + 1, importances[i], rank)
            for rank, i in enumerate(ranked_indices, 1)
        ],
        "feature string, position int, importance double, importance_rank int",
    )


def backtest_latest_year(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Train on prior years and score the latest; predictions are null if no prior years exist."""
    examples = get_examples(read_dataset(spark, data_dir, "accidents"))
    year = F.year("start_time")
    first_year, latest_year = examples.agg(F.min(year), F.max(year)).first()
    test_df = examples.filter(year == lit(latest_year))
    if first_year == latest_year:
        scored = test_df.withColumn("prediction", lit(None).cast("double"))
    else:
        scored = fit_model(
            examples.filter(year < latest_year), random_forest()
        ).transform(test_df)
    predictions = materialize(scored.select("id", "label", "prediction"))
    (workspace or Workspace.fresh(spark)).report_lines(
        "backtest", Quality.of(predictions).lines()
    )
    return predictions
