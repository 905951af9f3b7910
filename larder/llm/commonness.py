"""Global orderings of hashed n-grams that rank frequent ones last, to keep boilerplate out of join keys."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.arrays import mix64, unique_counts
from larder.llm.runtime import SLICE_BYTES, map_texts, text_slices
from larder.sources.scratch import staged

# Ranks at or above this value belong to common n-grams.
FIRST_COMMON_RANK = 1 << 57

_COUNT_SLICE_BYTES = 4 << 20
_MIN_REPEATS_IN_BATCH = 3
_SLOTS_PER_GRAM = 16
_MAX_GRAMS = 1 << 20


@dataclass(frozen=True)
class NgramFrequencies:
    """A hash table of at most 16 MiB that stores the log2 count of each common n-gram.

    The orderings are total regardless of the table's contents, so it affects an operator's cost but never its result.
    """

    levels: np.ndarray

    def ranks(self, ngrams: np.ndarray, seed: int = 0) -> np.ndarray:
        """Return non-negative 64-bit sort keys that put rare n-grams first and break ties with a seeded hash."""
        levels = self.levels[ngrams.view(np.int64) & (len(self.levels) - 1)].astype(
            np.int64
        )
        return levels * FIRST_COMMON_RANK + (mix64(ngrams, seed) >> np.uint64(7)).view(
            np.int64
        )


def broadcast_ngram_frequencies(
    texts: DataFrame, hash_ngrams: Callable[[pa.Array], np.ndarray]
) -> Broadcast:
    """Scan the ``text`` column and broadcast the ``NgramFrequencies`` of the hashes returned by ``hash_ngrams``.

    Only n-grams that repeat within a batch are shuffled. This covers any n-gram frequent enough to cause task skew.
    """

    def count_repeated_ngrams(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch["text"]
        ngrams, counts = unique_counts(
            np.concatenate(
                [hash_ngrams(texts[chunk]) for chunk in text_slices(texts, SLICE_BYTES)]
            )
        )
        is_repeated = counts >= _MIN_REPEATS_IN_BATCH
        return pa.record_batch(
            {"gram": ngrams[is_repeated].view(np.int64), "count": counts[is_repeated]}
        )

    batch_counts = map_texts(
        texts.select("text"),
        count_repeated_ngrams,
        "gram bigint, count bigint",
        _COUNT_SLICE_BYTES,
    )
    with staged(
        batch_counts.groupBy("gram").agg(
            F.log2(F.sum("count")).cast("tinyint").alias("level")
        )
    ) as ngram_levels:
        remaining_capacity, cutoff_level = _MAX_GRAMS, 0
        for level, count in sorted(
            ngram_levels.groupBy("level").count().collect(), reverse=True
        ):
            remaining_capacity -= count
            if remaining_capacity < 0:
                cutoff_level = level
                break
        common_ngrams = ngram_levels.filter(F.col("level") > cutoff_level).toArrow()
    levels = np.zeros(
        1 << max(len(common_ngrams) * _SLOTS_PER_GRAM - 1, 0).bit_length(), np.int8
    )
    np.maximum.at(
        levels,
        common_ngrams["gram"].to_numpy() & (len(levels) - 1),
        common_ngrams["level"].to_numpy(),
    )
    return texts.sparkSession.sparkContext.broadcast(NgramFrequencies(levels))
