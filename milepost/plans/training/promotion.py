"""Retraining on new reports, promoting the new model only if it outperforms the active one."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct
from pyspark.sql.types import StructType

from milepost.ml.frame import get_examples
from milepost.ml.splits import TEST, with_hash_split
from milepost.ml.training import NothingToLearn
from milepost.operators.columns import existing_columns, create_literal_df
from milepost.operators.dedup import keep_last
from milepost.plans.training.forest import fit_standard_forest
from milepost.plans.training.stage import Quality
from milepost.schema import FEED_ORDER
from milepost.scratch import materialize
from milepost.sources import files
from milepost.sources.datasets import read_dataset
from milepost.workspace import Workspace

REGISTRY_FOLDER = "models/severity"
COMPARISON_SCHEMA = (
    "id string, label double, old_prediction double, new_prediction double, promoted boolean, "
    "current_prediction double"
)


@dataclass(frozen=True)
class ModelRegistry:
    """A registry of immutable, numbered model versions.

    The active model is the highest version with a promotion marker. A marker is an empty folder
    created after the model is fully saved, so a crash never leaves a partial model active.
    """

    spark: SparkSession
    folder: str

    def add(self, model: PipelineModel) -> int:
        version = max(self._numbers("versions"), default=0) + 1
        model.save(f"{self.folder}/versions/{version}")
        return version

    def promote(self, version: int) -> None:
        files.make_folder(self.spark, f"{self.folder}/in_use/{version}")

    def in_use(self) -> PipelineModel | None:
        promoted = self._numbers("in_use")
        return (
            PipelineModel.load(f"{self.folder}/versions/{max(promoted)}")
            if promoted
            else None
        )

    def _numbers(self, subdir: str) -> list[int]:
        return [
            int(name)
            for name in files.list_subfolders(self.spark, f"{self.folder}/{subdir}")
        ]


def retrain(
    workspace: Workspace,
    accidents: DataFrame | str,
    messages: DataFrame,
    model_folder: str | None = None,
) -> DataFrame:
    """Retrain on ``accidents`` (a DataFrame or table name) merged with the latest messages.

    A subset of the accidents not yet in the table forms the holdout set. The new model is promoted
    if its weighted F1 on that set exceeds the old model's. On the first run, the old model is
    trained on the table alone. Returns both models' predictions for each holdout report.
    """
    spark = workspace.spark
    registry = ModelRegistry(spark, model_folder or workspace.path(REGISTRY_FOLDER))
    accidents = spark.table(accidents) if isinstance(accidents, str) else accidents
    existing, incoming = (
        get_examples(df).filter(isnotnull("id")) for df in (accidents, messages)
    )
    if (old_model := registry.in_use()) is None:
        registry.promote(registry.add(fit_standard_forest(existing.drop("label"))))
        old_model = registry.in_use()

    stored_ids = accidents.select("id").distinct().withColumn("is_stored", lit(True))
    reports = with_hash_split(keep_last(incoming, ["id"], FEED_ORDER)).join(
        stored_ids, "id", "left"
    )
    is_holdout = isnull("is_stored") & (col("split") == TEST)
    reports = materialize(reports.withColumn("held_out", is_holdout))
    columns = list(existing_columns(reports, accidents.columns))
    updates = reports.filter(~col("held_out")).select(columns)
    new_model = fit_standard_forest(
        existing.join(updates, "id", "left_anti").select(columns).union(updates)
    )
    version = registry.add(new_model)

    holdout = reports.filter("held_out")
    for name, model in (("old", old_model), ("new", new_model)):
        holdout = _with_prediction(holdout, model, f"{name}_prediction")
    old_metrics, new_metrics = (
        Quality.of(holdout.withColumnRenamed(f"{name}_prediction", "prediction"))
        for name in ("old", "new")
    )
    promoted = new_metrics.rows > 0 and new_metrics.f1 > old_metrics.f1
    if promoted:
        registry.promote(version)
    decision = f"Version {version} {'is now' if promoted else 'is not'} in use"
    lines = [
        "Old model",
        *old_metrics.lines(),
        "New model",
        *new_metrics.lines(),
        decision,
    ]
    workspace.report_lines("retraining", lines)
    scored = _with_prediction(holdout, registry.in_use(), "current_prediction")
    comparison = scored.withColumn("promoted", lit(promoted))
    return comparison.select(StructType.fromDDL(COMPARISON_SCHEMA).names)


def _with_prediction(
    df: DataFrame, model: PipelineModel, output_column: str
) -> DataFrame:
    scored = model.transform(df.withColumn("_report", struct("*")))
    return materialize(
        scored.select("_report.*", col("prediction").alias(output_column))
    )


def retrain_and_promote_model(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Retrain the random forest with the feed and promote it if it outperforms the active model."""
    accidents = read_dataset(spark, data_dir, "accidents")
    feed = read_dataset(spark, data_dir, "accident_feed")
    try:
        return retrain(workspace or Workspace.fresh(spark), accidents, feed)
    except NothingToLearn:
        return create_literal_df(spark, [], COMPARISON_SCHEMA)
