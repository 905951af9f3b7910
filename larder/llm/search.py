"""Exact top-k inner product search, using branch and bound on vertically decomposed vectors (de Vries et al., 2002).

Scores are accumulated one block of dimensions at a time. The remaining dimensions can contribute at most the
product of the two vectors' residual norms, so a candidate whose upper bound is below the k-th best score is pruned.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.arrays import parent_row_indices, concat_ranges
from larder.llm.runtime import map_partitions
from larder.operators.keyed import top_k_per_group
from larder.session import task_count

_DIMENSIONS_PER_STEP = 8
_QUERIES_PER_TILE = 64
_CANDIDATES_PER_TILE = 1024
# Per-pair cost of sparse scoring relative to dense matrix multiplication. It only pays off once most pairs are pruned.
_SPARSE_COST = 16
_MAX_SQUARED_NORM = float(2**62)
_CELLS_PER_TASK = 64


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component x to floor(scale * x), or to null if x is null, not finite or too large for 64 bits."""
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    return F.transform(scaled, lambda x: F.when(F.abs(x) < 2.0**63, F.floor(x)))


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, *, block_values: int = 1 << 19
) -> DataFrame:
    """Return the ``rank``, ``vec_id`` and ``score`` of each query's top ``k`` candidates, breaking ties by lowest id.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. A query never matches its own
    id. Rows with a null id, vector or component are dropped, as are vectors whose norm is large enough to overflow a
    score. Rows are deduplicated by id, keeping the smallest vector. Shorter vectors are zero-padded.

    Each side is split into blocks of about ``block_values`` values, and each pair of blocks is searched independently.
    """
    spark = queries.sparkSession
    query_blocks, grid_rows = _group_into_blocks(queries, block_values, 1)
    candidate_blocks, grid_cols = _group_into_blocks(
        candidates, block_values, -(-spark.sparkContext.defaultParallelism // grid_rows)
    )
    num_partitions = min(grid_rows * grid_cols, task_count(spark) * _CELLS_PER_TASK)

    def replicate_blocks(
        blocks: DataFrame, side: str, other_side: str, num_replicas: int
    ) -> DataFrame:
        replica_id = F.expr(f"explode(sequence(0L, {num_replicas - 1}))")
        replicated = blocks.toDF(f"{side}_block", side).withColumn(
            f"{other_side}_block", replica_id
        )
        return replicated.repartition(
            num_partitions, "queries_block", "candidates_block"
        )

    def search_partition(batches):
        for batch in batches:
            for query_block, candidate_block in zip(
                batch["queries"], batch["candidates"]
            ):
                yield from _search_block(query_block.values, candidate_block.values, k)

    block_pairs = replicate_blocks(
        query_blocks, "queries", "candidates", grid_cols
    ).hint("merge")
    block_pairs = block_pairs.join(
        replicate_blocks(candidate_blocks, "candidates", "queries", grid_rows),
        ["queries_block", "candidates_block"],
    )
    local_top_k = map_partitions(
        block_pairs, search_partition, "query_id bigint, vec_id bigint, score bigint"
    )
    global_top_k = top_k_per_group(
        local_top_k, ["query_id"], [F.desc("score"), "vec_id"], k
    )
    return global_top_k.select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def _group_into_blocks(
    df: DataFrame, block_values: int, min_blocks: int
) -> tuple[DataFrame, int]:
    """Group valid rows into numbered blocks by id hash, and return the blocks and the block count."""
    df = df.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    ).dropna()
    num_values = df.agg(F.sum(F.size("vector") + 1)).first()[0] or 0
    num_blocks = max(-(-num_values // block_values), min_blocks)
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_df = (
        df.filter(squared_norm < _MAX_SQUARED_NORM)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    blocks = valid_df.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)))
    return blocks.agg(F.collect_list(F.struct("vec_id", "vector"))), num_blocks


@dataclass(frozen=True)
class _Vertical:
    """Vectors in dimension-major layout, with each vector's residual norm after each step."""

    ids: np.ndarray
    dimensions: np.ndarray
    remaining: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, dimensions: np.ndarray) -> "_Vertical":
        steps = dimensions.reshape(-1, _DIMENSIONS_PER_STEP, len(ids))
        squared_norms = np.square(steps, dtype=float).sum(axis=1)
        suffix_sums = np.vstack(
            [np.cumsum(squared_norms[:0:-1], axis=0)[::-1], np.zeros(len(ids))]
        )
        return cls(ids, steps, np.sqrt(suffix_sums))

    def __getitem__(self, index: slice) -> "_Vertical":
        return _Vertical(
            self.ids[index], self.dimensions[..., index], self.remaining[:, index]
        )


def _search_block(query_block: pa.StructArray, candidate_block: pa.StructArray, k: int):
    sizes = [
        pc.list_value_length(side.field("vector")).to_numpy()
        for side in (query_block, candidate_block)
    ]
    padded_dim = (
        -(-max(1, *map(np.max, sizes)) // _DIMENSIONS_PER_STEP) * _DIMENSIONS_PER_STEP
    )
    matrices = [np.zeros((padded_dim, len(size)), np.int64) for size in sizes]
    for matrix, size, side in zip(matrices, sizes, (query_block, candidate_block)):
        matrix[concat_ranges(np.zeros_like(size), size), parent_row_indices(size)] = (
            side.field("vector").flatten().to_numpy()
        )

    # Process the dimensions with the largest sums of squares first to tighten the bounds as early as possible.
    squares = [np.square(matrix, dtype=float) for matrix in matrices]
    dim_order = np.argsort(-squares[0].sum(axis=1) * squares[1].sum(axis=1))
    score_bound = np.sqrt(squares[0].sum(axis=0).max() * squares[1].sum(axis=0).max())
    exact_dtype = np.float64 if score_bound < 2**52 else np.int64
    queries, candidates = (
        _Vertical.of(
            side.field("vec_id").to_numpy(), matrix[dim_order].astype(exact_dtype)
        )
        for side, matrix in zip((query_block, candidate_block), matrices)
    )
    for start in range(0, len(query_block), _QUERIES_PER_TILE):
        yield _top_k_for_tile(
            queries[start : start + _QUERIES_PER_TILE],
            candidates,
            k,
            slack=score_bound * 1e-12,
        )


def _top_k_for_tile(
    queries: _Vertical, candidates: _Vertical, k: int, slack: float
) -> pa.RecordBatch:
    """Scan the candidates in tiles of increasing size, pruning against each query's k-th best score so far."""
    top_k = np.empty((3, 0), np.int64)
    thresholds = np.full(len(queries.ids), -np.inf)
    start, tile_size = 0, 8 * k
    while start < len(candidates.ids):
        tile = candidates[start : start + tile_size]
        rows, columns, scores = _prune_candidates(queries, tile, thresholds - slack)
        matches = np.vstack([rows, tile.ids[columns], scores.astype(np.int64)])
        top_k = np.hstack([top_k, matches[:, queries.ids[rows] != matches[1]]])
        top_k = top_k[:, np.lexsort([top_k[1], -top_k[2], top_k[0]])]
        ranks = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0])
        thresholds[top_k[0, ranks == k - 1]] = top_k[2, ranks == k - 1]
        top_k = top_k[:, ranks < k]
        start = start + tile_size
        tile_size = min(tile_size * 4, _CANDIDATES_PER_TILE)
    return pa.record_batch(
        {"query_id": queries.ids[top_k[0]], "vec_id": top_k[1], "score": top_k[2]}
    )


def _prune_candidates(
    queries: _Vertical, tile: _Vertical, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, candidate indices and scores of the pairs that meet their query's threshold.

    Switches from dense to sparse scoring once few pairs remain.
    """
    steps = iter(range(len(queries.dimensions)))
    partial_scores = 0
    for step in steps:
        partial_scores += queries.dimensions[step].T @ tile.dimensions[step]
        keep_mask = (
            partial_scores + np.outer(queries.remaining[step], tile.remaining[step])
            >= thresholds[:, None]
        )
        if np.count_nonzero(keep_mask) * _SPARSE_COST <= keep_mask.size:
            break
    rows, columns = np.nonzero(keep_mask)
    scores = partial_scores[rows, columns]
    for step in steps:
        scores += np.einsum(
            "dn,dn->n",
            queries.dimensions[step][:, rows],
            tile.dimensions[step][:, columns],
        )
        keep_mask = (
            scores + queries.remaining[step, rows] * tile.remaining[step, columns]
            >= thresholds[rows]
        )
        rows = rows[keep_mask]
        columns = columns[keep_mask]
        scores = scores[keep_mask]
    return rows, columns, scores
