"""Per-task similarity scoring for one tile: a block of query ingredients against a block of candidate substitutes."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Similarity multiplier for two ingredients that have no unit in common.
_UNIT_MISMATCH_FACTOR = 0.1
# Scores are rounded to nine decimal places before ranking, so scores within this tolerance may still tie.
_TIE_TOLERANCE = 2e-9
_KEY_BATCH_SIZE = 2048


def shortlist(asking: pa.Table, offered: pa.Table, *, k: int) -> pa.Table:
    """Return the ``similarity`` of pairs whose ``item_b`` is the best of a top-``k`` kind for ``item_a`` in a diet."""
    offered = offered.sort_by("kind")
    similarity = _inner_products(asking["role"], offered["role"])
    candidate_mask = similarity > 0
    if candidate_mask.any():
        cooccurrence_penalty = _to_dense_matrix(
            asking["kept_apart"], offered["item"].combine_chunks()
        )
        unit_overlap = _inner_products(asking["measure"], offered["measure"])
        unit_similarity = unit_overlap**2 / np.outer(asking["links"], offered["links"])
        similarity *= np.where(cooccurrence_penalty > 0, cooccurrence_penalty, 1)
        similarity *= (
            _UNIT_MISMATCH_FACTOR + (1 - _UNIT_MISMATCH_FACTOR) * unit_similarity
        )
        candidate_mask &= _compute_candidate_mask(
            similarity * offered["trust"].to_numpy(), asking, offered, k
        )
    a, b = np.nonzero(candidate_mask)
    pairs = {
        "item_a": asking["item"].take(a),
        "item_b": offered["item"].take(b),
        "similarity": similarity[a, b],
    }
    return pa.table(pairs)


def _compute_candidate_mask(
    scores: np.ndarray, asking: pa.Table, offered: pa.Table, k: int
) -> np.ndarray:
    """Flag pairs that score highest within a top-``k`` kind for any diet. ``offered`` must be sorted by kind."""
    kind_ranks = pc.rank(offered["kind"], tiebreaker="dense").to_numpy()
    _, kind_offsets, kind_indices = np.unique(
        kind_ranks, return_index=True, return_inverse=True
    )
    query_diets = asking["diets"].to_pylist()
    candidate_diets = offered["diets"].to_pylist()
    mask = np.zeros(scores.shape, bool)
    for diet in set().union(*query_diets):
        eligible = np.outer(
            [diet in diets for diets in query_diets],
            [diet in diets for diets in candidate_diets],
        )
        kind_max_scores = np.maximum.reduceat(scores * eligible, kind_offsets, axis=1)
        threshold = (
            np.partition(kind_max_scores, -k, axis=1)[:, [-k]]
            if 0 < k <= len(kind_offsets)
            else 0
        )
        mask |= eligible & (
            scores
            >= np.maximum(kind_max_scores, threshold)[:, kind_indices] - _TIE_TOLERANCE
        )
    return mask


def _inner_products(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Compute pairwise inner products between the left and right sparse vectors."""
    left_keys, right_keys = (
        pc.unique(pc.list_flatten(side).flatten()[0]).drop_null()
        for side in (left, right)
    )
    shared_keys = left_keys.filter(pc.is_in(left_keys, right_keys)).sort()
    products = np.zeros((len(left), len(right)))
    for start in range(0, len(shared_keys), _KEY_BATCH_SIZE):
        keys = shared_keys.slice(start, _KEY_BATCH_SIZE)
        products += _to_dense_matrix(left, keys) @ _to_dense_matrix(right, keys).T
    return products


def _to_dense_matrix(vectors: pa.ChunkedArray, keys: pa.Array) -> np.ndarray:
    """Convert sparse vectors to a dense matrix with one row per vector and one column per key in ``keys``."""
    vector_keys, values = pc.list_flatten(vectors).flatten()
    entries = pa.table(
        [pc.list_parent_indices(vectors), pc.index_in(vector_keys, keys), values],
        ["row", "key", "value"],
    )
    rows, columns, values = (
        column.to_numpy() for column in entries.drop_null().columns
    )
    matrix = np.zeros((len(vectors), len(keys)))
    np.add.at(matrix, (rows, columns), values)
    return matrix
