"""Select the accident rows and columns used as model input."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull

from milepost.functions.geo import has_finite_start_coordinates
from milepost.functions.severity import has_valid_severity
from milepost.operators.columns import existing_columns, require_columns
from milepost.schema import (
    CATEGORICAL_COLUMNS,
    BOOLEAN_COLUMNS,
    MEASURE_COLUMNS,
    SEVERITIES,
    TIME_AND_LOCATION_COLUMNS,
)

UNKNOWN_CATEGORY = "unknown"
NUM_CLASSES = len(SEVERITIES)


@dataclass(frozen=True)
class FeatureColumns:
    """The source columns for features, excluding time and location."""

    categories: tuple[str, ...] = CATEGORICAL_COLUMNS
    measures: tuple[str, ...] = MEASURE_COLUMNS
    flags: tuple[str, ...] = BOOLEAN_COLUMNS

    @classmethod
    def found_in(cls, df: DataFrame) -> FeatureColumns:
        """Return the feature columns present in ``df``. Missing ones are left out of the model."""
        return cls(
            *(
                existing_columns(df, names)
                for names in (CATEGORICAL_COLUMNS, MEASURE_COLUMNS, BOOLEAN_COLUMNS)
            )
        )

    def inputs(self) -> list[str]:
        """Return every source column read by a model with these features."""
        return [
            *TIME_AND_LOCATION_COLUMNS,
            *self.categories,
            *self.measures,
            *self.flags,
        ]

    def with_defaults(self) -> dict[str, Column]:
        """Return expressions that impute ``unknown`` for categories and 0.0 for other columns."""
        return {
            **{name: category_value(name) for name in self.categories},
            **{name: _numeric_or_zero(name) for name in (*self.measures, *self.flags)},
        }


def category_value(name: str) -> Column:
    return expr(f"coalesce(`{name}`, '{UNKNOWN_CATEGORY}') AS `{name}`")


def _numeric_or_zero(name: str) -> Column:
    return expr(f"nanvl(coalesce(double(`{name}`), 0d), 0d) AS `{name}`")


def class_label(class_index: Column, num_classes: int, name: str = "label") -> Column:
    """Build a label column with the class count in its metadata, as the data may lack classes."""
    metadata = {"ml_attr": {"type": "nominal", "num_vals": num_classes}}
    return class_index.cast("double").alias(name, metadata=metadata)


def get_labelled_rows(accidents_df: DataFrame) -> DataFrame:
    """Keep rows with a valid severity, a timestamp and a location; add a zero-based ``label``."""
    require_columns(accidents_df, ["severity", *TIME_AND_LOCATION_COLUMNS])
    has_time, has_lat, has_lng = map(isnotnull, TIME_AND_LOCATION_COLUMNS)
    valid_df = accidents_df.filter(has_valid_severity() & has_time & has_lat & has_lng)
    return valid_df.select("*", class_label(col("severity") - 1, NUM_CLASSES))


def get_examples(accidents_df: DataFrame) -> DataFrame:
    """Return the labelled rows for which a feature vector can be built."""
    return get_labelled_rows(accidents_df).filter(has_finite_start_coordinates())


def is_scorable() -> Column:
    """Check that a row has a start time and finite coordinates, which cannot be imputed."""
    return (isnotnull("start_time") & has_finite_start_coordinates()).eqNullSafe(True)
