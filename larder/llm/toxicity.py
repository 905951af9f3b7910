"""Detect toxic passages as high-scoring segments of token log-odds, so that long texts do not dilute the signal."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.arrays import (
    run_start_mask,
    distinct,
    parent_row_indices,
    to_lists,
    to_structs,
)
from larder.llm.lexicon import SCORE_SCALE, Lexicon, learn_lexicons, tokenize_texts
from larder.llm.runtime import (
    SLICE_BYTES,
    map_partitions,
    map_texts,
    make_text_udf,
    with_struct_fields,
    workspace,
)
from larder.llm.segments import ExtremeValueLaw, maximal_segments
from larder.llm.training import NUM_FOLDS, Sigmoid, sample_labelled_examples
from larder.llm.words import ALPHANUMERIC, Words

_DEFAULT_POSITIVE_RATE = 0.1
_PASSAGES_SCHEMA = "array<struct<start: bigint, end: bigint, log_odds: double, p_value: double, text: string>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the distribution of its segment scores on clean text, and a probability calibrator.

    ``floor`` is the minimum score: the fraction of toxic texts among those with no evidence from the lexicon.
    """

    lexicon: Lexicon
    law: ExtremeValueLaw
    significance: float
    sigmoid: Sigmoid
    floor: float

    def judge(self, texts: pa.Array) -> pa.Array:
        """Return the toxicity ``score`` and the statistically significant ``passages`` of each text."""
        segments, token_counts = _find_segments(texts, self.lexicon)
        row_indices = segments[:, 0]
        log_odds = segments[:, 3] / SCORE_SCALE
        surprisal = self.law.surprise(log_odds, token_counts[row_indices])
        is_significant = surprisal >= -np.log(self.significance)
        passage_rows, starts, ends, _ = segments[is_significant].T
        passages = {
            "start": starts,
            "end": ends,
            "log_odds": log_odds[is_significant],
            "p_value": np.exp(-surprisal[is_significant]),
            "text": _extract_passage_texts(texts, passage_rows, starts, ends),
        }
        probabilities = self.sigmoid(
            _aggregate_surprisal(row_indices, surprisal, len(texts), self.significance)
        )
        return to_structs(
            {
                "score": self.floor + (1 - self.floor) * probabilities,
                "passages": to_lists(
                    to_structs(passages),
                    np.searchsorted(passage_rows, np.arange(len(texts) + 1)),
                ),
            }
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 50_000,
    max_tokens: int = 50_000,
    significance: float = 0.01,
) -> ToxicityModel:
    """Train on at most ``max_examples`` documents from ``labels`` (``doc_id``, ``label``), where 1 means toxic.

    The lexicon holds at most ``max_tokens`` discriminative tokens and stems, and up to as many stem exceptions.
    The model is calibrated on out-of-fold segments: each example is scored by a lexicon that was not trained on it.
    With fewer than two classes, all texts get the same score.
    """
    with workspace(docs.sparkSession) as stage:
        examples = sample_labelled_examples(docs, labels, max_examples, stage)
        *out_of_fold_lexicons, lexicon = learn_lexicons(examples, max_tokens, stage)
        scored = stage(_scan_out_of_fold(examples, out_of_fold_lexicons))
        total_score = F.aggregate(
            "scores", F.lit(0).cast("bigint"), lambda acc, score: acc + score
        )
        clean_totals = scored.filter("label = 0").agg(
            F.sum("tokens"), F.sum(F.size("scores")), F.sum(total_score) / SCORE_SCALE
        )
        null_distribution = ExtremeValueLaw.fit(
            *(total or 0 for total in clean_totals.first())
        )

        def compute_margins(batch: pa.RecordBatch) -> pa.RecordBatch:
            row_indices = parent_row_indices(
                pc.list_value_length(batch["scores"]).to_numpy()
            )
            surprisal = null_distribution.surprise(
                batch["scores"].flatten().to_numpy() / SCORE_SCALE,
                batch["tokens"].to_numpy()[row_indices],
            )
            evidence = _aggregate_surprisal(
                row_indices, surprisal, len(batch), significance
            )
            return pa.record_batch({"margin": evidence, "label": batch["label"]})

        margins = stage(
            map_partitions(
                scored,
                lambda batches: map(compute_margins, batches),
                "margin double, label int",
            )
        )
        # Exclude toxic texts with no evidence from calibration: they would flatten the sigmoid and make a single
        # incidental word look toxic.
        floor = (
            margins.filter("margin = 0")
            .selectExpr("count_if(label = 1) / (count(*) + 1)")
            .first()[0]
        )
        sigmoid = Sigmoid.fit(
            margins.filter("margin > 0 OR label = 0"), _DEFAULT_POSITIVE_RATE
        )
        return ToxicityModel(lexicon, null_distribution, significance, sigmoid, floor)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that ``text`` as a whole is toxic, and its significant ``passages``.

    Each passage has ``start`` and ``end`` token offsets, ``log_odds``, ``p_value`` and ``text``. Scores depend only
    on the text, so identical texts get identical scores. A null or empty text is scored like any text without toxic
    tokens. All rows are kept, existing columns with these two names are overwritten, and other columns pass through.
    """
    return with_struct_fields(docs, _prediction_column(docs, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, *, threshold: float = 0.3
) -> DataFrame:
    """Return the rows whose ``score_toxicity`` score is below ``threshold``, with their columns unchanged."""
    return docs.filter(_prediction_column(docs, model)["score"] < threshold)


def _prediction_column(docs: DataFrame, model: ToxicityModel) -> Column:
    return make_text_udf(
        docs.sparkSession, model.judge, f"score double, passages {_PASSAGES_SCHEMA}"
    )("text")


def _find_segments(texts: pa.Array, lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximal-scoring segments of the texts and the token count of each text."""
    tokens = tokenize_texts(texts)
    return maximal_segments(lexicon.score(tokens), tokens.offsets), tokens.counts


def _extract_passage_texts(
    texts: pa.Array, row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    words = Words.of(texts.take(distinct(row_indices)), ALPHANUMERIC)
    word_offsets = words.offsets[np.cumsum(run_start_mask(row_indices)) - 1]
    byte_ranges = zip(
        words.starts[word_offsets + starts], words.ends[word_offsets + ends - 1]
    )
    return pa.array(
        [words.data[start:end].tobytes() for start, end in byte_ranges], pa.string()
    )


def _aggregate_surprisal(
    row_indices: np.ndarray, surprisal: np.ndarray, num_texts: int, significance: float
) -> np.ndarray:
    """Return log1p of each text's total surprisal over significant segments, falling back to its top segment."""
    evidence = np.bincount(
        row_indices, surprisal * (surprisal >= -np.log(significance)), num_texts
    ).astype(float)
    np.maximum.at(evidence, row_indices, surprisal)
    return np.log1p(evidence)


def _scan_out_of_fold(
    examples: DataFrame, out_of_fold_lexicons: list[Lexicon]
) -> DataFrame:
    def scan_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        fold_results = []
        for fold in distinct(batch["fold"].to_numpy()):
            fold_rows = batch.filter(pc.equal(batch["fold"], fold))
            segments, token_counts = _find_segments(
                fold_rows["text"], out_of_fold_lexicons[fold]
            )
            scores = to_lists(
                segments[:, 3],
                np.searchsorted(segments[:, 0], np.arange(len(fold_rows) + 1)),
            )
            fold_results.append(
                pa.record_batch(
                    {
                        "label": fold_rows["label"],
                        "tokens": token_counts,
                        "scores": scores,
                    }
                )
            )
        return pa.concat_batches(fold_results)

    return map_texts(
        examples,
        scan_batch,
        "label int, tokens bigint, scores array<bigint>",
        NUM_FOLDS * SLICE_BYTES,
    )
