"""Token log-odds ratios between two labels, with an informative Dirichlet prior (Monroe et al., 2008).

An inflected word is often too rare to score reliably. Rare tokens are pooled into progressively shorter stems until
their counts are significant, and each token backs off to its most specific scored form (whole token or stem). A stem's
score is only a prior for its tokens, so a token observed in clean texts scores lower.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.arrays import (
    distinct,
    sizes_to_offsets,
    parent_row_indices,
    mix64,
    unique_counts,
)
from larder.llm.runtime import map_texts
from larder.llm.training import NUM_FOLDS
from larder.llm.words import ALPHANUMERIC, LOW_BYTE_MASKS, Words
from larder.sources.literals import literal_table
from larder.sources.scratch import Materializer

# Scores are integer thousandths of a nat, so their sums do not depend on how rows are batched.
SCORE_SCALE = 1000

_LABELS = ("clean", "toxic")
# The held-out fold of each lexicon. The last fold is empty, so its lexicon trains on all examples.
_HELD_OUT_FOLDS = range(NUM_FOLDS + 1)
_WHOLE_TOKEN = 0
_STEM_BYTES = (8, 7, 6, 5, 4)
_ROOT_MASK = LOW_BYTE_MASKS[_STEM_BYTES[-1]]
# Pseudocounts distributed across forms by overall frequency, on top of 0.5 per form.
_PRIOR_COUNTS = 1000
# Minimum likelihood-ratio statistic for a form to be scored (p = 0.0001).
_MIN_STATISTIC = 15.1
# Each toxic text sets one of its fold's bits in a 64-bit mask, giving a lower bound on a form's document frequency.
_BITS_PER_FOLD = 64 // NUM_FOLDS
_MIN_TEXTS = 3
_STEM_PRIOR_COUNTS = 1
_MAX_BACKGROUND_SCORE = -0.005
_COUNT_SLICE_BYTES = 4 << 20


def tokenize_texts(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric tokens."""
    return Words.of(pc.utf8_lower(texts), ALPHANUMERIC)


@dataclass(frozen=True)
class Lexicon:
    """Hashed ``forms`` with their ``scores`` and prefixes (``roots``), and a ``background`` score for other tokens."""

    forms: pa.Array
    scores: np.ndarray
    roots: pa.Array
    background: int

    def score(self, tokens: Words) -> np.ndarray:
        """Return the log-odds score of each token."""
        prefixes = tokens.heads()
        scores = np.full(len(prefixes), self.background)
        candidate_indices = pc.indices_nonzero(
            pc.is_in(pa.array(prefixes & _ROOT_MASK), self.roots)
        ).to_numpy()
        scores[candidate_indices] = self.look_up(
            tokens.hashes(candidate_indices), prefixes[candidate_indices]
        )
        return scores

    def look_up(self, hashes: np.ndarray, prefixes: np.ndarray) -> np.ndarray:
        """Look up log-odds scores by token hash and byte prefix."""
        scores = np.full(len(prefixes), self.background)
        for forms in (
            *(_stem_hashes(prefixes, size) for size in reversed(_STEM_BYTES)),
            hashes,
        ):
            indices = pc.index_in(pa.array(forms), self.forms).fill_null(-1).to_numpy()
            scores[indices >= 0] = self.scores[indices[indices >= 0]]
        return scores


def learn_lexicons(
    examples: DataFrame, max_forms: int, stage: Materializer
) -> list[Lexicon]:
    """Train one lexicon per held-out fold, then a final one on all ``examples`` (``text``, ``label``, ``fold``)."""
    vocabulary = stage(_build_vocabulary(examples))
    max_rows = max_forms * len(_HELD_OUT_FOLDS)
    label_sums = vocabulary.agg(
        *(
            F.array(*(F.sum(F.col(label)[fold]) for fold in _HELD_OUT_FOLDS))
            for label in _LABELS
        )
    ).first()
    clean_totals, toxic_totals = (
        [float(total or 0) for total in fold_sums] for fold_sums in label_sums
    )
    totals = {
        "clean": F.get(F.lit(clean_totals), "fold"),
        "toxic": F.get(F.lit(toxic_totals), "fold"),
    }
    statistic, score = _likelihood_ratio_and_log_odds(totals)

    tokens = _explode_folds(vocabulary)
    relative_frequencies = {
        f"{label}_share": F.col(label) / (totals[label] + 1) for label in _LABELS
    }
    significant_forms = _select_significant_forms(tokens, statistic >= _MIN_STATISTIC)
    significant_forms = significant_forms.withColumns(
        {"statistic": statistic, "score": score, **relative_frequencies}
    )
    top_forms = (
        significant_forms.orderBy(F.desc("statistic"), "fold", "size", "token", "head")
        .limit(max_rows)
        .toArrow()
    )

    roots = distinct(
        top_forms.filter(pc.greater(top_forms["score"], 0))["head"].to_numpy()
        & int(_ROOT_MASK)
    )
    toxic_roots = F.broadcast(
        literal_table(examples.sparkSession, zip(roots.tolist()), "root bigint")
    )
    override_candidates = tokens.filter("clean > 0").join(
        toxic_roots, F.expr(f"(head & {_ROOT_MASK}) = root"), "left_semi"
    )
    override_candidates = (
        override_candidates.orderBy(F.desc("clean"), "fold", "token")
        .limit(max_rows)
        .toArrow()
    )

    def build_fold_lexicon(fold: int) -> Lexicon:
        fold_forms, fold_tokens = (
            table.filter(pc.equal(table["fold"], fold))[:max_forms]
            for table in (top_forms, override_candidates)
        )
        return _add_stem_overrides(
            _build_lexicon(fold_forms),
            fold_tokens,
            (toxic_totals[fold] + 1) / (clean_totals[fold] + 1),
        )

    return list(map(build_fold_lexicon, _HELD_OUT_FOLDS))


def _build_vocabulary(examples: DataFrame) -> DataFrame:
    """Return each ``token`` with its prefix (``head``), ``texts`` bitmask and label counts with each fold held out."""
    text_bit = F.expr(
        f"shiftleft(bigint(label), int(fold * {_BITS_PER_FOLD} + pmod(xxhash64(text), {_BITS_PER_FOLD})))"
    )
    schema = "token bigint, head bigint, cell bigint, count bigint, texts bigint"
    batch_counts = map_texts(
        examples.withColumn("bit", text_bit), _count_tokens, schema, _COUNT_SLICE_BYTES
    )

    def sum_training_counts(label: int) -> Column:
        sums = (
            F.expr(f"sum(if(cell % 2 = {label} AND cell div 2 != {fold}, count, 0))")
            for fold in _HELD_OUT_FOLDS
        )
        return F.array(*sums).alias(_LABELS[label])

    return batch_counts.groupBy("token", "head").agg(
        *map(sum_training_counts, (0, 1)), F.bit_or("texts").alias("texts")
    )


def _explode_folds(vocabulary: DataFrame) -> DataFrame:
    """Explode the vocabulary into one row per token and held-out ``fold``."""
    held_out_mask = F.expr(
        f"if(fold < {NUM_FOLDS}, shiftleft({2**_BITS_PER_FOLD - 1}L, fold * {_BITS_PER_FOLD}), 0)"
    )
    return (
        vocabulary.select(
            "token",
            "head",
            "texts",
            F.posexplode(F.arrays_zip(*_LABELS)).alias("fold", "counts"),
        )
        .withColumns(
            {
                "size": F.lit(_WHOLE_TOKEN),
                "texts": F.col("texts").bitwiseAND(F.bitwise_not(held_out_mask)),
            }
        )
        .select("fold", "size", "token", "head", "texts", "counts.*")
        .filter("clean + toxic > 0")
    )


def _select_significant_forms(forms: DataFrame, is_significant: Column) -> DataFrame:
    """Select significant tokens and stems. A stem's counts exclude tokens covered by a longer significant form."""
    for size in _STEM_BYTES:
        stem_cols = {
            "size": size,
            "token": 0,
            "head": F.col("head").bitwiseAND(int(LOW_BYTE_MASKS.view(np.int64)[size])),
        }
        backoff_cols = {
            name: F.when(F.col("telling"), F.col(name)).otherwise(value)
            for name, value in stem_cols.items()
        }
        grouped = (
            forms.withColumn("telling", is_significant)
            .withColumns(backoff_cols)
            .groupBy("fold", *stem_cols)
        )
        forms = grouped.agg(
            *(F.sum(label).alias(label) for label in _LABELS),
            F.bit_or("texts").alias("texts"),
        )
    return forms.filter(is_significant)


def _stem_hashes(prefixes: np.ndarray, size: int) -> np.ndarray:
    return mix64(prefixes & LOW_BYTE_MASKS[size], size)


def _count_tokens(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Count each token's document frequency per (fold, label) ``cell``. Repeats within a text add no evidence."""
    tokens = tokenize_texts(batch["text"])
    encoded = pa.array(tokens.hashes().view(np.int64)).dictionary_encode()
    token_ids = encoded.indices.to_numpy().astype(np.int64)
    prefixes = np.empty(len(encoded.dictionary), np.int64)
    prefixes[token_ids] = tokens.heads().view(np.int64)
    token_ids, row_indices = np.divmod(
        distinct(token_ids * len(batch) + parent_row_indices(tokens.counts)), len(batch)
    )
    cells = batch["fold"].to_numpy() * 2 + batch["label"].to_numpy()
    keys = token_ids * (NUM_FOLDS * 2) + cells[row_indices]
    text_bits = batch["bit"].to_numpy()[row_indices][np.argsort(keys, kind="stable")]
    keys, counts = unique_counts(keys)
    token_ids, cells = np.divmod(keys, NUM_FOLDS * 2)
    hashes = encoded.dictionary.take(token_ids)
    text_masks = np.bitwise_or.reduceat(text_bits, sizes_to_offsets(counts)[:-1])
    return pa.record_batch(
        {
            "token": hashes,
            "head": prefixes[token_ids],
            "cell": cells,
            "count": counts,
            "texts": text_masks,
        }
    )


def _likelihood_ratio_and_log_odds(totals: dict[str, Column]) -> tuple[Column, Column]:
    """Compute a form's likelihood-ratio statistic and log-odds ratio from its counts and the per-label totals."""
    overall_frequency = (F.col("clean") + F.col("toxic")) / (
        totals["clean"] + totals["toxic"]
    )
    statistic, log_odds = 0, {}
    for label, total in totals.items():
        count = F.col(label)
        statistic += F.when(
            count > 0, 2 * count * F.log(count / (total * overall_frequency))
        ).otherwise(0)
        smoothed = count + 0.5 + _PRIOR_COUNTS * overall_frequency
        log_odds[label] = F.log(smoothed / (total + _PRIOR_COUNTS + 1 - smoothed))
    # Require a minimum document frequency, since many tokens from a single text can inflate a stem's count.
    has_low_support = (log_odds["toxic"] > log_odds["clean"]) & (
        F.bit_count("texts") < _MIN_TEXTS
    )
    return (
        F.when(has_low_support, 0).otherwise(statistic),
        log_odds["toxic"] - log_odds["clean"],
    )


def _build_lexicon(forms: pa.Table) -> Lexicon:
    """Build a lexicon from scored forms.

    Out-of-vocabulary tokens share one background score, which is kept negative so that segments terminate.
    """
    hashes, prefixes = (
        forms[name].to_numpy().view(np.uint64) for name in ("token", "head")
    )
    for size in _STEM_BYTES:
        hashes = np.where(
            forms["size"].to_numpy() == size, _stem_hashes(prefixes, size), hashes
        )
    clean_log_prob, toxic_log_prob = (
        np.log1p(-forms[f"{label}_share"].to_numpy().sum())
        for label in ("clean", "toxic")
    )
    scores = np.rint(forms["score"].to_numpy() * SCORE_SCALE).astype(np.int64)
    background = round(
        min(toxic_log_prob - clean_log_prob, _MAX_BACKGROUND_SCORE) * SCORE_SCALE
    )
    return Lexicon(
        pa.array(hashes), scores, pa.array(distinct(prefixes & _ROOT_MASK)), background
    )


def _add_stem_overrides(
    lexicon: Lexicon, tokens: pa.Table, base_odds: float
) -> Lexicon:
    """Add overrides for tokens whose own counts give a lower score than their stem's positive score."""
    hashes, prefixes = (
        tokens[name].to_numpy().view(np.uint64) for name in ("token", "head")
    )
    prior_scores = lexicon.look_up(hashes, prefixes)
    prior_odds = base_odds * np.exp(prior_scores / SCORE_SCALE)
    toxic_counts = tokens["toxic"].to_numpy() + _STEM_PRIOR_COUNTS * prior_odds / (
        1 + prior_odds
    )
    clean_counts = tokens["clean"].to_numpy() + _STEM_PRIOR_COUNTS / (1 + prior_odds)
    token_scores = np.maximum(
        np.rint(np.log(toxic_counts / clean_counts / base_odds) * SCORE_SCALE),
        lexicon.background,
    ).astype(np.int64)
    needs_override = (token_scores < prior_scores) & ~np.isin(
        hashes, lexicon.forms.to_numpy()
    )
    forms = pa.concat_arrays([lexicon.forms, pa.array(hashes[needs_override])])
    return replace(
        lexicon,
        forms=forms,
        scores=np.append(lexicon.scores, token_scores[needs_override]),
    )
