"""Word shingle sets, with prefix and bitmap filters that bound the overlap between two sets."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from larder.llm.arrays import distinct, sizes_to_offsets, parent_row_indices, to_lists
from larder.llm.commonness import broadcast_ngram_frequencies
from larder.llm.runtime import SLICE_BYTES, map_partitions, map_texts, text_slices
from larder.llm.words import Words, ngram_hashes

MIN_BITMAP_LONGS = 16
LINK_COLUMNS = ("node_a", "node_b", "n_shared", "n_union")
LINK_SCHEMA = ", ".join(f"{name} bigint" for name in LINK_COLUMNS)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``size`` words as 64-bit hashes, ignoring ASCII case.

    A text with fewer than ``size`` words yields a single shingle, and a text with no words yields none.
    """
    words = Words.of(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    ngrams = ngram_hashes(word_hashes, size)

    def get_shingles(start: int, end: int) -> np.ndarray:
        if end - start >= size:
            return distinct(ngrams[start : end - size + 1])
        return ngram_hashes(
            np.pad(word_hashes[start:end], (0, size - (end - start))), size
        )[: end - start]

    return [get_shingles(start, end) for start, end in pairwise(words.offsets.tolist())]


@dataclass(frozen=True)
class Shingling:
    """Sketches and compares the shingle sets of texts (``node``, ``text``), using ``orders`` global orderings."""

    size: int
    threshold: Fraction
    orders: int
    commonness: Broadcast

    @classmethod
    def of(
        cls, texts: DataFrame, size: int, threshold: Fraction, num_orderings: int
    ) -> "Shingling":
        """Derive the global orderings from shingle frequencies across all texts."""
        frequencies = broadcast_ngram_frequencies(
            texts, lambda batch: np.concatenate(shingle_sets(batch, size))
        )
        return cls(size, threshold, num_orderings, frequencies)

    @property
    def other_prefixes(self) -> list[str]:
        """Names of the sketch columns that hold the prefixes for orderings 1 and up."""
        return [f"prefix_{ordering}" for ordering in range(1, self.orders)]

    def sketches(self, texts: DataFrame) -> DataFrame:
        """Compute each shingle set's ``size``, ``prefix`` under ordering 0, ``other_prefixes`` and ``bitmap``.

        The other prefixes are not index keys, so their tokens are truncated to 16 bits: a collision only lets an extra
        candidate pair through the filter. Each shingle flips one bit of the bitmap, whose length is a power of two
        with at least one bit per shingle.
        """

        def sketch_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            sets = shingle_sets(batch["text"], self.size)
            shingles = np.concatenate(sets)
            sizes = np.array(list(map(len, sets)))
            (index_prefixes, *filter_prefixes), prefix_offsets = self._prefixes(
                shingles, sizes
            )
            truncated_prefixes = (
                to_lists(tokens.astype(np.int16), prefix_offsets)
                for tokens in filter_prefixes
            )
            bitmap_longs = 1 << np.ceil(
                np.log2(np.maximum(sizes / 64, MIN_BITMAP_LONGS))
            ).astype(np.int64)
            bitmap_offsets = sizes_to_offsets(bitmap_longs)
            rows = parent_row_indices(sizes)
            bit_indices = (bitmap_offsets * 64)[rows] + (
                shingles.view(np.int64) & (bitmap_longs * 64 - 1)[rows]
            )
            bits = (
                np.bincount(bit_indices, minlength=bitmap_offsets[-1] * 64) & 1
            ).astype(bool)
            return pa.record_batch(
                {
                    "node": batch["node"],
                    "size": sizes,
                    "prefix": to_lists(index_prefixes, prefix_offsets),
                    "bitmap": to_lists(
                        np.packbits(bits).view(np.int64), bitmap_offsets
                    ),
                    **dict(zip(self.other_prefixes, truncated_prefixes)),
                }
            )

        schema = "node bigint, size bigint, prefix array<bigint>, bitmap array<bigint>"
        schema += "".join(f", {name} array<smallint>" for name in self.other_prefixes)
        return map_texts(texts.select("node", "text"), sketch_batch, schema)

    def links(self, blocks: DataFrame) -> DataFrame:
        """Return the pairs whose exact Jaccard similarity meets the threshold.

        Each input text has a ``block``, which must fit in memory, and ``partners``: the smaller node ids in that block
        to compare it with. The output columns are ``node_a``, ``node_b``, ``n_shared`` and ``n_union``.
        """

        def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            current_block, shingles_by_node = None, {}
            for rows in (
                batch[row_slice]
                for batch in batches
                for row_slice in text_slices(batch["text"], SLICE_BYTES)
            ):
                matches = []
                for row, shingles in zip(
                    rows.drop_columns("text").to_pylist(),
                    shingle_sets(rows["text"], self.size),
                ):
                    if row["block"] != current_block:
                        current_block, shingles_by_node = row["block"], {}
                    shingles_by_node[row["node"]] = shingles
                    for partner in row["partners"]:
                        n_union = len(
                            distinct(
                                np.concatenate([shingles, shingles_by_node[partner]])
                            )
                        )
                        n_shared = (
                            len(shingles) + len(shingles_by_node[partner]) - n_union
                        )
                        if n_shared >= self.threshold * n_union:
                            matches.append((partner, row["node"], n_shared, n_union))
                yield pa.record_batch(
                    list(np.array(matches, np.int64).reshape(-1, len(LINK_COLUMNS)).T),
                    list(LINK_COLUMNS),
                )

        sorted_blocks = blocks.repartition("block").sortWithinPartitions(
            "block", "node"
        )
        return map_partitions(sorted_blocks, verify_pairs, LINK_SCHEMA)

    def _prefixes(
        self, shingles: np.ndarray, sizes: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the sets' concatenated prefixes for each ordering, and the offsets shared by all orderings.

        A prefix holds a set's lowest ranks. Its length is one more than the number of shingles that can go unmatched
        while still meeting the threshold.
        """
        max_unmatched = (
            sizes + (-sizes * self.threshold.numerator) // self.threshold.denominator
        )
        prefix_lengths = np.minimum(max_unmatched + 1, sizes)
        offsets = sizes_to_offsets(sizes).tolist()
        set_ranges = list(zip(offsets, offsets[1:], prefix_lengths.tolist()))

        def build_prefixes(ordering: int) -> np.ndarray:
            ranks = self.commonness.value.ranks(shingles, ordering)
            return np.concatenate(
                [
                    np.sort(ranks[start:end])[:length]
                    for start, end, length in set_ranges
                ]
            )

        return list(map(build_prefixes, range(self.orders))), sizes_to_offsets(
            prefix_lengths
        )
