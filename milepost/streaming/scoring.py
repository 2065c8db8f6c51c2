"""Streaming severity prediction for accident reports."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from milepost.functions.severity import HIGH_SEVERITY
from milepost.ml.families import FOREST
from milepost.ml.frame import NUM_CLASSES, FeatureColumns
from milepost.ml.scoring import save_model, score_reports
from milepost.ml.training import NothingToLearn
from milepost.operators.columns import create_literal_df
from milepost.plans.training.forest import SCORING_MODEL_NAME, fit_standard_forest
from milepost.schema import FEED_SCHEMA, BOOLEAN, INTEGER, DOUBLE
from milepost.sources.datasets import read_dataset
from milepost.streaming.job import StreamJob
from milepost.streaming.state import deduplicate_deliveries, with_delivery_counts
from milepost.streaming.tables import AppendTable
from milepost.workspace import Workspace

PREDICTION_SCHEMA = StructType(
    [
        FEED_SCHEMA["message_id"],
        FEED_SCHEMA["id"],
        StructField("scored", BOOLEAN),
        StructField("predicted_severity", INTEGER),
        StructField("high_probability", DOUBLE),
    ]
)


class ScoreSeverity(StreamJob):
    """Writes one prediction per message using a saved model (the tuned forest by default)."""

    name = "score_severity"

    def __init__(self, workspace: Workspace, model_path: str | None = None):
        super().__init__(workspace)
        self.model = PipelineModel.load(
            model_path or workspace.path("models", FOREST.output)
        )
        self.predictions = AppendTable(
            self.spark, f"{self.folder}/predictions", PREDICTION_SCHEMA
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        inputs_df = stream_df.select(
            "message_id", "id", *FeatureColumns.found_in(stream_df).inputs()
        )
        return with_delivery_counts(inputs_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        high_probability = sum(
            col("probabilities")[label]
            for label in range(HIGH_SEVERITY - 1, NUM_CLASSES)
        )
        predictions_df = score_reports(
            self.model, deduplicate_deliveries(self.hold(batch_df))
        ).select(
            "message_id",
            "id",
            "scored",
            (col("prediction") + 1).cast("int").alias("predicted_severity"),
            high_probability.alias("high_probability"),
        )
        self.predictions.append(batch_id, predictions_df)

    def result(self) -> DataFrame:
        return self.predictions.read()


def stream_score_severity(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Train and save the standard forest, score the feed as a stream, and return the scores."""
    workspace = workspace or Workspace.fresh(spark)
    try:
        model = fit_standard_forest(read_dataset(spark, data_dir, "accidents"))
    except NothingToLearn:
        return create_literal_df(spark, [], PREDICTION_SCHEMA.toDDL())
    job = ScoreSeverity(workspace, save_model(workspace, SCORING_MODEL_NAME, model))
    return job.replay(read_dataset(spark, data_dir, "accident_feed"))
