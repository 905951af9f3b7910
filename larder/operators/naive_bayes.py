"""Multi-label Naive Bayes over sparse features.

Training is a single aggregation and the model is stored as a table, so neither the examples nor the
vocabulary have to fit in memory, and all labels are trained in the same pass.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.session import run_concurrently
from larder.sources.literals import literal_table

_PRIORS_SCHEMA = "position int, label string, example_count bigint, log_odds double"
_EVIDENCE_SCHEMA = "feature bigint, evidence array<double>"


@dataclass(frozen=True)
class NaiveBayes:
    """A saved model: example counts and prior log odds per label, and log-odds weights (``evidence``) per feature."""

    labels: list[str]
    example_counts: list[int]
    log_odds: list[float]
    evidence: DataFrame

    @classmethod
    def train(
        cls,
        examples: DataFrame,
        labels: Sequence[str],
        folder: str,
        smoothing: float = 5.0,
    ) -> Self:
        """Train on arrays of distinct ``features`` and of ``labels``, and save the model to a new folder.

        Each feature gets ``smoothing`` pseudo-counts at the prior rate, which limits the weight of rare features.
        """
        spark = examples.sparkSession
        label_counts = F.array(
            *(F.count_if(F.array_contains("labels", label)) for label in labels)
        )
        count_aggs = F.count("*").alias("seen"), label_counts.cast(
            "array<bigint>"
        ).alias("labelled")
        total_count, positives = examples.agg(*count_aggs).first()
        prior_rates = [(positive + 1) / (total_count + 2) for positive in positives]
        log_odds = [math.log(rate / (1 - rate)) for rate in prior_rates]

        def feature_weight(label_index: int) -> Column:
            positive = (
                F.col("labelled")[label_index] + smoothing * prior_rates[label_index]
            )
            return (
                F.log(positive / (F.col("seen") + smoothing - positive))
                - log_odds[label_index]
            )

        weights = (
            F.array(*map(feature_weight, range(len(labels))))
            .cast("array<double>")
            .alias("evidence")
        )
        features = examples.select(F.explode("features").alias("feature"), "labels")
        evidence = (
            features.groupBy("feature").agg(*count_aggs).select("feature", weights)
        )
        priors = literal_table(
            spark,
            zip(range(len(labels)), labels, positives, log_odds, strict=True),
            _PRIORS_SCHEMA,
        )
        run_concurrently(
            spark,
            [
                lambda: evidence.write.parquet(f"{folder}/evidence"),
                lambda: priors.coalesce(1).write.parquet(f"{folder}/priors"),
            ],
        )
        return cls.load(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a saved model."""
        priors = sorted(
            spark.read.schema(_PRIORS_SCHEMA).parquet(f"{folder}/priors").collect()
        )
        return cls(
            [row.label for row in priors],
            [row.example_count for row in priors],
            [row.log_odds for row in priors],
            spark.read.schema(_EVIDENCE_SCHEMA).parquet(f"{folder}/evidence"),
        )

    def predict(self, examples: DataFrame) -> DataFrame:
        """Replace ``features`` with ``probabilities``, one per label. The other columns must form a unique key."""
        key_cols = [column for column in examples.columns if column != "features"]
        features = examples.select(
            *key_cols, F.explode_outer("features").alias("feature")
        )

        def label_probability(label_index: int) -> Column:
            log_odds = (
                F.coalesce(F.sum(F.col("evidence")[label_index]), F.lit(0.0))
                + self.log_odds[label_index]
            )
            return 1 / (1 + F.exp(-log_odds))

        probabilities = F.array(*map(label_probability, range(len(self.labels)))).cast(
            "array<double>"
        )
        grouped = features.join(self.evidence, "feature", "left").groupBy(*key_cols)
        return grouped.agg(
            F.count("*").alias("seen"), probabilities.alias("probabilities")
        ).drop("seen")
