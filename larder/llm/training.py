"""Shared training utilities for the text classifiers: bounded sampling of labelled texts and probability calibration."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.arrays import sizes_to_offsets, mix64, to_lists
from larder.llm.runtime import make_text_udf
from larder.llm.shingles import shingle_sets
from larder.sources.scratch import Materializer

NUM_FOLDS = 4

_NUM_MINHASHES = 5
_SHINGLE_WORDS = 5
_NEWTON_STEPS = 50


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, stage: Materializer
) -> DataFrame:
    """Sample at most ``max_examples`` labelled documents by id hash, returning ``text``, ``label`` and ``fold``.

    Labels other than 0 and 1, null ids and ids with conflicting labels are ignored, and one text is kept per id.
    Near-duplicates with the same label are deduplicated, since the words of a frequently copied page would otherwise
    be spuriously correlated with its label.
    """
    valid_labels = labels.select("doc_id", F.col("label").cast("int")).filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.expr("if(min(label) = max(label), min(label), NULL) AS label"))
        .dropna()
    )
    sample = consistent_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts_by_doc = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .groupBy("doc_id", "label")
    )
    minhash_udf = make_text_udf(docs.sparkSession, _minhash_signatures, "array<bigint>")
    examples = stage(
        texts_by_doc.agg(F.max("text").alias("text")).withColumn(
            "signature", minhash_udf("text")
        )
    )

    hashes = examples.select("doc_id", "label", F.posexplode("signature"))
    bucket_min_ids = hashes.groupBy("label", "pos", "col").agg(
        F.min("doc_id").alias("doc_id")
    )
    canonical_ids = stage(
        bucket_min_ids.groupBy("doc_id")
        .count()
        .filter(F.col("count") * 2 > _NUM_MINHASHES)
    )
    fold = F.pmod(F.hash("doc_id"), F.lit(NUM_FOLDS)).alias("fold")
    return examples.join(F.broadcast(canonical_ids), "doc_id", "left_semi").select(
        "text", "label", fold
    )


def _minhash_signatures(texts: pa.Array) -> pa.Array:
    shingles_per_text = [
        shingles if len(shingles) else np.zeros(1, np.uint64)
        for shingles in shingle_sets(texts, _SHINGLE_WORDS)
    ]
    shingles = np.concatenate(shingles_per_text)
    starts = sizes_to_offsets(list(map(len, shingles_per_text)))[:-1]
    signatures = np.column_stack(
        [
            np.minimum.reduceat(mix64(shingles, seed), starts)
            for seed in range(_NUM_MINHASHES)
        ]
    )
    return to_lists(
        signatures.ravel().view(np.int64),
        np.arange(len(shingles_per_text) + 1) * _NUM_MINHASHES,
    )


@dataclass(frozen=True)
class Sigmoid:
    """Platt scaling: maps a classifier's margin to the probability of label 1 (Platt, 1999)."""

    slope: float
    intercept: float

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -(self.slope * margins + self.intercept)))

    @classmethod
    def fit(cls, held_out: DataFrame, base_rate: float) -> "Sigmoid":
        """Fit to the ``margin`` and ``label`` of a bounded sample. With no examples, always predict ``base_rate``.

        Targets are smoothed away from 0 and 1, so the parameters stay finite when the classes are perfectly separable.
        """
        sample = (
            held_out.select("margin", "label")
            .toArrow()
            .sort_by([("margin", "ascending"), ("label", "ascending")])
        )
        margins = sample["margin"].to_numpy()
        labels = sample["label"].to_numpy() == 1
        if labels.all() or not labels.any() or np.ptp(margins) == 0:
            positive_rate = (labels.sum() + base_rate) / (len(labels) + 1)
            return cls(0.0, float(np.log(positive_rate / (1 - positive_rate))))

        targets = np.where(
            labels, 1 - 1 / (labels.sum() + 2), 1 / ((~labels).sum() + 2)
        )
        design_matrix = np.column_stack([margins, np.ones(len(margins))])
        coefficients = np.zeros(2)

        def log_loss(parameters: np.ndarray) -> float:
            return (
                np.logaddexp(0, design_matrix @ parameters)
                - targets * (design_matrix @ parameters)
            ).sum()

        for _ in range(_NEWTON_STEPS):
            probabilities = cls(*coefficients)(margins)
            hessian = design_matrix.T * (
                probabilities * (1 - probabilities)
            ) @ design_matrix + 1e-9 * np.eye(2)
            step = np.linalg.solve(hessian, design_matrix.T @ (targets - probabilities))
            while log_loss(coefficients + step) > log_loss(coefficients):
                step /= 2
            coefficients += step
            if np.abs(step).max() < 1e-8:
                break
        return cls(*coefficients.tolist())
