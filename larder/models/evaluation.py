"""Train/test splitting of recipes and model evaluation metrics."""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.sources.scratch import materialize

logger = logging.getLogger(__name__)

# Hold out one in every N recipes for testing. Predictions are still made for all recipes.
HOLDOUT_EVERY = 5


def is_held_out(key: Column | str = "recipe_id") -> Column:
    """Return whether a row is in the holdout set. This depends only on the key, so all runs and models agree."""
    return F.pmod(key, F.lit(HOLDOUT_EVERY)) == 0


def split_column(has_label: Column, otherwise: str) -> Column:
    """Build the ``split`` column: ``train`` or ``test`` for labelled recipes, and ``otherwise`` for the rest."""
    return (
        F.when(~has_label, otherwise)
        .when(is_held_out(), "test")
        .otherwise("train")
        .alias("split")
    )


def save_metrics(metrics: DataFrame, model_folder: str) -> None:
    """Write a small table of test metrics to the model folder and log its rows."""
    saved_metrics = materialize(metrics, f"{model_folder}/metrics")
    if logger.isEnabledFor(logging.INFO):
        for row in saved_metrics.collect():
            logger.info("Test results of %s: %s", model_folder, row.asDict())


def area_under_curve(
    df: DataFrame, group_col: str, label_col: str, probability_col: str
) -> DataFrame:
    """Compute the ROC ``auc`` and the counts of ``positives`` and ``negatives`` for each group.

    AUC is the probability that a positive scores higher than a negative, with ties counting as half.
    Probabilities are rounded to six decimal places, which bounds the work per group.
    """
    score_bin = F.round(probability_col, 6).alias("level")
    bin_counts = df.groupBy(group_col, score_bin).agg(
        F.count_if(label_col).alias("positives"),
        F.count_if(~F.col(label_col)).alias("negatives"),
    )
    negatives_below = (
        F.sum("negatives").over(Window.partitionBy(group_col).orderBy("level"))
        - F.col("negatives") / 2
    )
    grouped = bin_counts.withColumn(
        "wins", negatives_below * F.col("positives")
    ).groupBy(group_col)
    num_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return grouped.agg(
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        F.try_divide(F.sum("wins"), num_pairs).alias("auc"),
    )
