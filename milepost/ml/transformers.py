"""Stateless feature transformers that are saved and loaded with their pipeline."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import cos, dayofmonth, hour, month, sin, when, year

from milepost.functions.geo import to_ecef
from milepost.functions.numbers import is_finite
from milepost.ml.frame import FeatureColumns, is_scorable
from milepost.schema import CATEGORICAL_COLUMNS, BOOLEAN_COLUMNS, MEASURE_COLUMNS

# Output columns of CyclicalTimeEncoder and EcefEncoder, in feature order.
TIME_FEATURES = (
    "year_num",
    "month_sin",
    "month_cos",
    "day_sin",
    "day_cos",
    "hour_sin",
    "hour_cos",
)
LOCATION_FEATURES = ("ecef_x", "ecef_y", "ecef_z")

# Extraction function, first value and last value of each cyclical time field.
CYCLES = {"month": (month, 1, 12), "day": (dayofmonth, 1, 31), "hour": (hour, 0, 23)}


def make_param(name: str, doc: str, type_converter: Callable) -> Param:
    return Param(Params._dummy(), name, doc, type_converter)


class PersistableStage(DefaultParamsReadable, DefaultParamsWritable):
    """A pipeline stage that is persisted through its params."""


class MissingValueImputer(Transformer, PersistableStage):
    """Imputes missing values so that a saved model can score incomplete records."""

    categoryCols = make_param(
        "categoryCols", "columns of text", TypeConverters.toListString
    )
    measureCols = make_param(
        "measureCols", "columns of numbers", TypeConverters.toListString
    )
    flagCols = make_param("flagCols", "columns of flags", TypeConverters.toListString)
    finiteOnly = make_param(
        "finiteOnly", "infinities count as missing", TypeConverters.toBoolean
    )

    def __init__(
        self,
        *,
        categoryCols: Sequence[str] = CATEGORICAL_COLUMNS,
        measureCols: Sequence[str] = MEASURE_COLUMNS,
        flagCols: Sequence[str] = BOOLEAN_COLUMNS,
        finiteOnly: bool = False,
    ):
        super().__init__()
        self._set(categoryCols=categoryCols, measureCols=measureCols, flagCols=flagCols)
        self._set(finiteOnly=finiteOnly)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        column_params = (self.categoryCols, self.measureCols, self.flagCols)
        columns = FeatureColumns(
            *(tuple(self.getOrDefault(param)) for param in column_params)
        )
        imputed_cols = columns.with_defaults()
        if self.getOrDefault(self.finiteOnly):
            for name in columns.measures:
                imputed_cols[name] = when(
                    is_finite(name), imputed_cols[name]
                ).otherwise(0.0)
        return dataset.withColumns(imputed_cols)


class ScorableRowFilter(Transformer, PersistableStage):
    """Drops rows without a timestamp or finite coordinates, to avoid null or NaN features."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.filter(is_scorable())


class CyclicalTimeEncoder(Transformer, HasInputCol, PersistableStage):
    """Adds a timestamp's year and sine/cosine encodings of its month, day and hour.

    By default the first and last values of a cycle share an encoding: December equals January, and
    hour 23 equals hour 0. With ``truePeriods`` they are one step apart, like other adjacent values.
    """

    truePeriods = make_param(
        "truePeriods", "keep the ends of cycles apart", TypeConverters.toBoolean
    )

    def __init__(self, *, inputCol: str = "start_time", truePeriods: bool = False):
        super().__init__()
        self._set(inputCol=inputCol, truePeriods=truePeriods)

    def setInputCol(self, value: str) -> CyclicalTimeEncoder:
        return self._set(inputCol=value)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        time_col = self.getInputCol()
        period_offset = int(self.getOrDefault(self.truePeriods))
        features = {"year_num": year(time_col).cast("double")}
        for name, (extract, first, last) in CYCLES.items():
            angle = (
                (extract(time_col) - first) * math.tau / (last - first + period_offset)
            )
            features |= {f"{name}_sin": sin(angle), f"{name}_cos": cos(angle)}
        return dataset.withColumns(features)


class EcefEncoder(Transformer, PersistableStage):
    """Adds Cartesian (ECEF) coordinates in metres, so nearby locations have similar values."""

    latCol = make_param("latCol", "column of degrees north", TypeConverters.toString)
    lngCol = make_param("lngCol", "column of degrees east", TypeConverters.toString)

    def __init__(self, *, latCol: str = "start_lat", lngCol: str = "start_lng"):
        super().__init__()
        self.setLatCol(latCol).setLngCol(lngCol)

    def getLatCol(self) -> str:
        return self.getOrDefault(self.latCol)

    def setLatCol(self, value: str) -> EcefEncoder:
        return self._set(latCol=value)

    def getLngCol(self) -> str:
        return self.getOrDefault(self.lngCol)

    def setLngCol(self, value: str) -> EcefEncoder:
        return self._set(lngCol=value)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        coordinates = to_ecef(self.getLatCol(), self.getLngCol())
        return dataset.withColumns(dict(zip(LOCATION_FEATURES, coordinates)))
