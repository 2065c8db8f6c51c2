"""Assemble feature columns into a vector and scale them to unit standard deviation.

``VectorAssembler`` and ``StandardScaler`` each convert every row to JVM objects and back. These
stages compute the same values with column expressions and convert only when a model needs it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, stddev_samp

from milepost.functions.numbers import rescale, unit_scale_factor
from milepost.ml.transformers import PersistableStage, make_param


class ScaledVectorAssembler(Model, HasInputCols, PersistableStage):
    """Scales each column by its factor and adds the ``features`` vector and ``feature_array``."""

    factors = make_param(
        "factors", "what to multiply each column by", TypeConverters.toListFloat
    )

    def __init__(
        self, *, inputCols: Sequence[str] = (), factors: Sequence[float] | None = None
    ):
        super().__init__()
        self._set(inputCols=inputCols, factors=factors or [1.0] * len(inputCols))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        col_factors = zip(self.getInputCols(), self.getOrDefault(self.factors))
        scaled_sql = ", ".join(
            f"`{name}` * double('{factor!r}')" for name, factor in col_factors
        )
        assembled_df = dataset.withColumn("feature_array", expr(f"array({scaled_sql})"))
        return assembled_df.withColumn("features", array_to_vector("feature_array"))


class UnitVarianceScaler(Estimator, HasInputCols, PersistableStage):
    """Fits a ``ScaledVectorAssembler`` that scales to unit sample variance without centring.

    Each column is first rescaled by its range, so finite values cannot overflow the variance and a
    constant column has a variance of exactly 0. Constant columns are scaled to 0. Category indices
    are zero-based and need no rescaling, so they are aggregated in the first of the two passes and
    looked up only once.
    """

    indexCols = make_param(
        "indexCols", "the inputs that are indices", TypeConverters.toListString
    )

    def __init__(self, *, inputCols: Sequence[str] = (), indexCols: Sequence[str] = ()):
        super().__init__()
        self._set(inputCols=inputCols, indexCols=indexCols)

    def _fit(self, dataset: DataFrame) -> ScaledVectorAssembler:
        input_cols = self.getInputCols()
        index_cols = self.getOrDefault(self.indexCols)
        stat_exprs = (
            (
                f"stddev_samp(`{c}`)"
                if c in index_cols
                else f"array(min(`{c}`), max(`{c}`))"
            )
            for c in input_cols
        )
        stats = dict(zip(input_cols, dataset.selectExpr(*stat_exprs).first()))
        ranges = {
            c: [bound or 0.0 for bound in stats[c]]
            for c in input_cols
            if c not in index_cols
        }
        factors = {name: 1 / stats[name] if stats[name] else 0.0 for name in index_cols}
        if ranges:
            stddev_exprs = (
                stddev_samp(rescale(name, *bounds)) for name, bounds in ranges.items()
            )
            for name, stddev in zip(ranges, dataset.agg(*stddev_exprs).first()):
                factors[name] = (
                    unit_scale_factor(*ranges[name]) / stddev if stddev else 0.0
                )
        return ScaledVectorAssembler(
            inputCols=input_cols, factors=[factors[name] for name in input_cols]
        )
