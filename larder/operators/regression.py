"""Linear regression that is robust to missing values and outliers in the target or the features."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from itertools import combinations_with_replacement
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.sources.literals import literal_table

# An outlier lies outside the 5th-95th percentile range by more than this multiple of the range's width.
_IQR_MULTIPLIER = 1.5
# A row gets zero weight once its residual reaches this multiple of the median absolute residual.
_RESIDUAL_LIMIT = 6
_MODEL_SCHEMA = (
    "features array<string>, lows array<double>, typicals array<double>, highs array<double>, "
    "weights array<double>"
)


@dataclass(frozen=True)
class RobustRegression:
    """A fitted model: each feature's valid range and median, and the weights, starting with the intercept.

    Null or out-of-range features are imputed with the median. ``weights`` is empty if there were no training rows.
    """

    features: list[str]
    lows: list[float]
    typicals: list[float]
    highs: list[float]
    weights: list[float]

    @classmethod
    def train(
        cls,
        df: DataFrame,
        target_col: str,
        feature_cols: Sequence[str],
        iterations: int = 3,
    ) -> Self:
        """Fit by iteratively reweighted least squares with Tukey's biweight, starting from the target's median.

        Each iteration aggregates the normal equations, so only a few dozen sums are collected to the driver.
        """
        df = df.select(
            *(F.col(column).cast("double") for column in (target_col, *feature_cols))
        )
        target_quantiles, *feature_quantiles = df.approxQuantile(
            df.columns, [0.05, 0.5, 0.95], 0.001
        )
        low, median, high = np.array(
            [quantiles or [0.0] * 3 for quantiles in feature_quantiles]
        ).T
        margin = _IQR_MULTIPLIER * (high - low)
        feature_stats = (
            list(feature_cols),
            (low - margin).tolist(),
            median.tolist(),
            (high + margin).tolist(),
        )
        if not target_quantiles:
            return cls(*feature_stats, weights=[])

        model = cls(
            *feature_stats, weights=[target_quantiles[1], *[0.0] * len(feature_cols)]
        )
        input_cols = [f"x{index}" for index in range(len(feature_cols) + 1)]
        design_df = df.select(*model._inputs(), target_col).toDF(*input_cols, "y")
        for _ in range(iterations):
            weights = _reweighted_fit(design_df, input_cols, model.weights)
            model = cls(*feature_stats, weights=weights)
        return model

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to a new folder."""
        literal_table(spark, [astuple(self)], _MODEL_SCHEMA).write.parquet(
            f"{folder}/model"
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a saved model."""
        return cls(*spark.read.schema(_MODEL_SCHEMA).parquet(f"{folder}/model").first())

    def prediction(self) -> Column:
        """Return an expression that predicts the target from the feature columns."""
        if not self.weights:
            return F.lit(None).cast("double")
        return sum(
            value * weight
            for value, weight in zip(self._inputs(), self.weights, strict=True)
        )

    def _inputs(self) -> list[Column]:
        inputs = [F.lit(1.0)]
        for name, low, median, high in zip(
            self.features, self.lows, self.typicals, self.highs, strict=True
        ):
            value = F.col(name).cast("double")
            inputs.append(F.when(value.between(low, high), value).otherwise(median))
        return inputs


def _reweighted_fit(
    design_df: DataFrame, input_cols: list[str], weights: list[float]
) -> list[float]:
    """Run one iteration of reweighted least squares, regressing ``y`` on ``input_cols``."""
    fitted_sql = " + ".join(
        f"{name} * weights[{index}]" for index, name in enumerate(input_cols)
    )
    df = design_df.withColumn("weights", F.lit(weights)).withColumn(
        "residual", F.expr(f"abs(y - ({fitted_sql}))")
    )
    cutoff = max(_RESIDUAL_LIMIT * df.approxQuantile("residual", [0.5], 0.01)[0], 1e-6)
    inliers = df.filter(F.col("residual") < cutoff).withColumn(
        "trust", (1 - (F.col("residual") / cutoff) ** 2) ** 2
    )

    columns = [*input_cols, "y"]
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    sums = inliers.selectExpr(
        *(f"sum(trust * {columns[i]} * {columns[j]})" for i, j in pairs)
    ).first()
    moments = np.zeros((len(columns), len(columns)))
    for (i, j), total in zip(pairs, sums, strict=True):
        moments[i, j] = moments[j, i] = total
    return np.linalg.lstsq(moments[:-1, :-1], moments[:-1, -1], rcond=None)[0].tolist()
