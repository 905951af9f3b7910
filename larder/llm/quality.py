"""Score text quality with heuristic rules and a calibrated logistic regression on hashed n-grams."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.llm.arrays import (
    sizes_to_offsets,
    parent_row_indices,
    concat_ranges,
    row_sums,
    mix64,
    unique_counts,
    to_lists,
    to_structs,
    totals_by_key,
)
from larder.llm.runtime import map_texts, make_text_udf, with_struct_fields, workspace
from larder.llm.training import Sigmoid, sample_labelled_examples
from larder.llm.words import Words, ngram_hashes

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

_IS_SYMBOL = bytes(byte in b"#*$%&|<>" for byte in range(256))
_REPEAT_NGRAM_SIZE = 3
_CHAR_NGRAM_SIZE = 3
# Word unigrams, word bigrams and character n-grams each get their own hash buckets, a few per training example.
_NUM_FEATURE_FAMILIES = 3
_BUCKET_BITS = 14
_NUM_FEATURES = _NUM_FEATURE_FAMILIES << _BUCKET_BITS
_GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)
_DEFAULT_POSITIVE_RATE = 0.9


@dataclass(frozen=True)
class QualityModel:
    """A linear model over hashed n-grams, with a sigmoid that maps its margin to the probability of good quality."""

    weights: np.ndarray
    sigmoid: Sigmoid

    def judge(self, texts: pa.Array) -> pa.Array:
        """Return the heuristic metrics and ``quality`` score for each text."""
        words = Words.of(texts)
        hashes = words.hashes()
        return to_structs(
            {
                **_compute_metrics(words, hashes),
                "quality": self.sigmoid(_compute_margins(words, hashes, self.weights)),
            }
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 8000,
    regularization: float = 0.01,
    iterations: int = 20,
) -> QualityModel:
    """Train on the full text of up to ``max_examples`` documents in ``labels`` (``doc_id``, ``label``), where 1 is good.

    Three quarters of the examples are used to fit the weights, and the rest for calibration. With a single class, the
    model predicts a constant probability. With no labels, it classifies every text as good.
    """
    with workspace(docs.sparkSession) as stage:
        examples = sample_labelled_examples(docs, labels, max_examples, stage)
        training_set, weights = examples.filter("fold != 0"), np.zeros(
            _NUM_FEATURES, np.float32
        )
        if training_set.select("label").distinct().count() == 2:
            training_set = training_set.repartition(
                docs.sparkSession.sparkContext.defaultParallelism
            )
            vectors = map_texts(
                training_set,
                _to_sparse_vectors,
                StructType().add("label", "integer").add("features", VectorUDT()),
            )
            lr_model = LogisticRegression(
                regParam=regularization, elasticNetParam=0.5, maxIter=iterations
            ).fit(vectors)
            weights = lr_model.coefficients.toArray().astype(np.float32)

        def predict_margins(batch: pa.RecordBatch) -> pa.RecordBatch:
            words = Words.of(batch["text"])
            return pa.record_batch(
                {
                    "margin": _compute_margins(words, words.hashes(), weights),
                    "label": batch["label"],
                }
            )

        calibration_set = map_texts(
            examples.filter("fold = 0"), predict_margins, "margin double, label int"
        )
        return QualityModel(
            weights, Sigmoid.fit(calibration_set, _DEFAULT_POSITIVE_RATE)
        )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_quality: float = 0.5,
) -> DataFrame:
    """Add metrics computed on the full ``text``, the predicted probability ``quality``, and two filter flags.

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (any of ``#*$%&|<>``),
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words covered by a repeated
    trigram). ``base_failed`` flags texts with too few words or too many repeated words. ``kept`` is true if those rules
    pass and the quality is at least ``min_quality``. Null and empty texts have all-zero metrics and fail.

    Results depend only on the text, so identical texts get identical flags. No rows are dropped. The output columns
    overwrite existing columns of the same name, and other columns pass through.
    """
    schema = ", ".join(
        [*(f"{name} bigint" for name in QUALITY_METRICS), "quality double"]
    )
    scored_docs = with_struct_fields(
        docs, make_text_udf(docs.sparkSession, model.judge, schema)("text")
    )
    fails_rules = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    return scored_docs.withColumns(
        {
            "base_failed": fails_rules,
            "kept": ~fails_rules & (F.col("quality") >= min_quality),
        }
    )


def _compute_metrics(words: Words, hashes: np.ndarray) -> dict[str, np.ndarray]:
    def count_per_text(
        mask: np.ndarray, offsets: np.ndarray = words.text_offsets
    ) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))

    ngram_starts, ngram_counts = words.windows(_REPEAT_NGRAM_SIZE)
    repeat_starts = ngram_starts[
        totals_by_key(
            ngram_hashes(hashes, _REPEAT_NGRAM_SIZE)[ngram_starts]
            + parent_row_indices(ngram_counts).view(np.uint64)
        )
        > 1
    ]
    in_repeated_ngram = np.zeros(len(hashes), bool)
    in_repeated_ngram[repeat_starts[:, None] + np.arange(_REPEAT_NGRAM_SIZE)] = True
    continuation_bytes = count_per_text(words.data & 0xC0 == 0x80)
    return {
        "n_words": words.counts,
        "word_chars": row_sums(words.ends - words.starts, words.offsets)
        - continuation_bytes,
        "n_symbols": count_per_text(
            np.frombuffer(words.data.tobytes().translate(_IS_SYMBOL), bool)
        ),
        "n_dup_lines": _count_duplicate_lines(words),
        "n_repeat_words": count_per_text(in_repeated_ngram, words.offsets),
    }


def _count_duplicate_lines(words: Words) -> np.ndarray:
    data, counts = words.data.tobytes(), []
    for start, end in pairwise(words.text_offsets.tolist()):
        lines = list(filter(bytes.strip, data[start:end].split(b"\n")))
        counts.append(len(lines) - len(set(lines)))
    return np.array(counts, np.int64)


def _hash_ngrams_to_buckets(
    words: Words, hashes: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return (hash bucket per n-gram, n-gram count per text) for each feature family."""
    families = []
    for ngram_size in (1, 2):
        ngram_starts, ngram_counts = words.windows(ngram_size)
        hashed_ngrams = mix64(ngram_hashes(hashes, ngram_size)) >> np.uint64(
            64 - _BUCKET_BITS
        )
        families.append((hashed_ngrams.astype(np.uint32)[ngram_starts], ngram_counts))
    data = words.data.tobytes()
    texts = [
        data[start:end].decode(errors="replace")
        for start, end in pairwise(words.text_offsets.tolist())
    ]
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    char_offsets = sizes_to_offsets(list(map(len, texts)))
    hashed_ngrams = code_points * _GOLDEN_RATIO_32
    for shift in range(1, _CHAR_NGRAM_SIZE):
        hashed_ngrams = (hashed_ngrams[:-1] + code_points[shift:]) * _GOLDEN_RATIO_32
    ngram_counts = np.maximum(np.diff(char_offsets) - _CHAR_NGRAM_SIZE, 0)
    return [
        *families,
        (
            (hashed_ngrams >> np.uint32(32 - _BUCKET_BITS))[
                concat_ranges(char_offsets[:-1], ngram_counts)
            ],
            ngram_counts,
        ),
    ]


def _extract_features(
    words: Words, hashes: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Return sparse (row, feature, value) arrays for each feature family.

    Each value is the square root of the n-gram's relative frequency, which normalizes for text length.
    """
    features = []
    for family, (buckets, ngram_counts) in enumerate(
        _hash_ngrams_to_buckets(words, hashes)
    ):
        row_bucket_keys, frequencies = unique_counts(
            np.repeat(
                np.arange(len(ngram_counts), dtype=np.uint32) << _BUCKET_BITS,
                ngram_counts,
            )
            | buckets
        )
        rows, buckets = np.divmod(row_bucket_keys.astype(np.int64), 1 << _BUCKET_BITS)
        features.append(
            (
                rows,
                buckets + (family << _BUCKET_BITS),
                np.sqrt(frequencies / ngram_counts[rows]),
            )
        )
    return features


def _compute_margins(
    words: Words, hashes: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    margins = np.zeros(len(words.counts))
    for rows, features, values in _extract_features(words, hashes):
        margins += np.bincount(rows, weights[features] * values, len(margins))
    return margins


def _to_sparse_vectors(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Convert a batch of labelled texts to features in MLlib's sparse vector layout."""
    words = Words.of(batch["text"])
    rows, features, values = map(
        np.concatenate, zip(*_extract_features(words, words.hashes()))
    )
    order = np.argsort(rows, kind="stable")
    offsets = np.searchsorted(rows[order], np.arange(len(batch) + 1))
    vectors = {
        "type": np.zeros(len(batch), np.int8),
        "size": np.full(len(batch), _NUM_FEATURES, np.int32),
        "indices": to_lists(features[order].astype(np.int32), offsets),
        "values": to_lists(values[order], offsets),
    }
    return pa.record_batch({"label": batch["label"], "features": to_structs(vectors)})
