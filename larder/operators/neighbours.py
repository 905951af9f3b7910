"""K-nearest-neighbour search by Euclidean distance, without comparing all pairs of points.

Hyperplanes fitted to a bounded sample partition space into cells of similar row count, one task each. A query
first searches its own cell, then probes only the cells that are closer than its k-th neighbour so far.
"""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from larder.operators.keyed import top_k_per_group
from larder.operators.skew import salted_join
from larder.session import task_count
from larder.sources.scratch import materialize

_MIN_CELL = 2_000
_MAX_CELL = 100_000
_SMALL_CELLS = 8
_SAMPLE_PER_CELL = 256
_MAX_SAMPLE_VALUES = 16_000_000
_SITES_PER_LEAF, _QUERIES_PER_STEP = 256, 16_384
_SEARCH_RESULT_SCHEMA = (
    "spot string, space bigint, point array<double>, distances array<double>, site_ids array<bigint>, "
    "radius double, visits array<int>"
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def nearest_neighbours(
    queries: DataFrame, sites: DataFrame, k: int, radius_factor: float = 1.0
) -> DataFrame:
    """Add ``neighbours`` to each query: its ``k`` nearest sites, as a sorted array of (``distance``, ``site_id``).

    Both inputs have a bigint ``space`` and an array of doubles ``point``; sites also have a ``site_id``. A query
    matches only sites in the same space, and is dropped if there are none. A ``radius_factor`` of 1 is exact.
    A lower value is faster but approximate: it skips cells beyond that fraction of the k-th distance.
    """
    # Hyperplanes cannot separate identical points, so deduplicate the queries and keep the first k sites per point.
    queries = _with_point_key(queries)
    sites = _with_point_key(sites.select("space", "point", "site_id"))
    sites = materialize(
        top_k_per_group(sites, ["spot"], ["site_id"], k).drop("spot", "rank")
    )
    planes = queries.sparkSession.sparkContext.broadcast(_fit_cells(sites))

    @F.arrow_udf("int")
    def assign_cell(points: pa.Array) -> pa.Array:
        return pa.array(_assign_leaves(planes.value, _to_matrix(points)), pa.int32())

    def search(query_df: DataFrame, plan_probes: bool) -> DataFrame:
        def search_group(query_table: pa.Table, site_table: pa.Table) -> pa.Table:
            return _search_cell(
                query_table,
                site_table,
                k,
                radius_factor,
                planes.value if plan_probes else None,
            )

        return (
            _group_by_cell(query_df)
            .cogroup(_group_by_cell(site_df))
            .applyInArrow(search_group, _SEARCH_RESULT_SCHEMA)
        )

    site_df = sites.withColumn("cell", assign_cell("point"))
    point_cols = ["spot", "space", "point"]
    distinct_queries = queries.select(*point_cols).dropDuplicates(["spot"])
    first_pass = distinct_queries.withColumns(
        {"cell": assign_cell("point"), "radius": F.lit(math.inf)}
    )
    first_pass = materialize(search(first_pass, plan_probes=True))
    second_pass = search(
        first_pass.select(*point_cols, "radius", F.explode("visits").alias("cell")),
        plan_probes=False,
    )

    candidates = F.arrays_zip(
        F.col("distances").alias("distance"), F.col("site_ids").alias("site_id")
    )
    nearest = F.slice(F.sort_array(F.flatten(F.collect_list(candidates))), 1, k).alias(
        "neighbours"
    )
    neighbours = (
        first_pass.union(second_pass)
        .filter(F.size("site_ids") > 0)
        .groupBy("spot")
        .agg(nearest)
    )
    return salted_join(queries, neighbours, ["spot"], spread_by=queries.columns).drop(
        "spot"
    )


def _with_point_key(df: DataFrame) -> DataFrame:
    """Add ``spot``, a 128-bit hash of the space and point. Arrays of doubles are slow as sort and join keys."""
    hashes = (
        F.xxhash64(F.lit(seed), "space", "point").cast("string") for seed in range(2)
    )
    return df.withColumn("spot", F.concat_ws(" ", *hashes))


def _group_by_cell(df: DataFrame) -> GroupedData:
    return df.repartitionById(task_count(df.sparkSession), "cell").groupBy(
        "space", "cell"
    )


def _fit_cells(sites: DataFrame) -> np.ndarray:
    """Fit hyperplanes for enough cells that each fits in one task's memory. The result depends only on the sites."""
    num_sites, num_dims = sites.agg(F.count("*"), F.max(F.size("point"))).first()
    num_cells = max(
        min(_SMALL_CELLS, num_sites // _MIN_CELL), math.ceil(num_sites / _MAX_CELL)
    )
    if num_cells <= 1:
        return np.empty((0, 0))
    sample_size = min(
        num_cells * _SAMPLE_PER_CELL, _MAX_SAMPLE_VALUES // num_dims, num_sites
    )
    sample = sites.filter(
        F.pmod(F.xxhash64("space", "site_id"), F.lit(num_sites)) < sample_size
    ).toArrow()
    return _fit_planes(
        _to_matrix(
            sample.sort_by([("space", "ascending"), ("site_id", "ascending")])["point"]
        ),
        num_cells,
    )


def _fit_planes(points: np.ndarray, min_leaves: float) -> np.ndarray:
    """Build a PCA tree in heap order. Each row is a unit normal and an offset that split a node at its median."""
    planes = np.zeros(
        (2 ** math.ceil(math.log2(max(min_leaves, 1))) - 1, points.shape[1] + 1)
    )
    planes[:, 0] = 1
    pending = {0: points}
    for node, plane in enumerate(planes):
        node_points = pending.pop(node)
        if len(node_points) > 1:
            centred = node_points - node_points.mean(axis=0)
            plane[:-1] = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -1]
            plane[-1] = np.median(node_points @ plane[:-1])
        above = node_points @ plane[:-1] > plane[-1]
        pending[2 * node + 1], pending[2 * node + 2] = (
            node_points[~above],
            node_points[above],
        )
    return planes


def _signed_distances(planes: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", planes[:, :-1], points) - planes[:, -1]


def _assign_leaves(planes: np.ndarray, points: np.ndarray) -> np.ndarray:
    nodes = np.zeros(len(points), dtype=np.int64)
    for _ in range(len(planes).bit_length()):
        nodes = 2 * nodes + 1 + (_signed_distances(planes[nodes], points) > 0)
    return nodes - len(planes)


def _find_nearby_leaves(
    planes: np.ndarray, points: np.ndarray, radius: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (row, leaf) pairs for the leaves that may lie within each point's radius, excluding its own leaf."""
    rows = np.arange(len(points))
    nodes = np.zeros(len(points), dtype=np.int64)
    for _ in range(len(planes).bit_length()):
        distances = _signed_distances(planes[nodes], points[rows])
        below = distances <= radius[rows]
        above = distances > -radius[rows]
        rows = np.r_[rows[below], rows[above]]
        nodes = np.r_[2 * nodes[below] + 1, 2 * nodes[above] + 2]
    leaves = nodes - len(planes)
    is_other_leaf = leaves != _assign_leaves(planes, points)[rows]
    return rows[is_other_leaf], leaves[is_other_leaf]


def _search_cell(
    query_table: pa.Table,
    site_table: pa.Table,
    k: int,
    radius_factor: float,
    cell_planes: np.ndarray | None,
) -> pa.Table:
    """Find each query's nearest sites within its radius in one cell and, given ``cell_planes``, the cells to probe."""
    points = _to_matrix(query_table["point"])
    radius = query_table["radius"].to_numpy()
    distances = np.full((len(points), k), np.inf)
    indices = np.zeros((len(points), k), dtype=np.int64)
    if len(points) and len(site_table):
        sites = _to_matrix(site_table["point"])
        planes = _fit_planes(sites, len(sites) / _SITES_PER_LEAF)
        sites_by_leaf = dict(
            _group_by_key(np.arange(len(sites)), _assign_leaves(planes, sites))
        )
        for start in range(0, len(points), _QUERIES_PER_STEP):
            batch_slice = slice(start, start + _QUERIES_PER_STEP)
            batch = points[batch_slice]
            top_k = (distances[batch_slice], indices[batch_slice])
            _update_nearest(
                top_k,
                batch,
                sites,
                sites_by_leaf,
                np.arange(len(batch)),
                _assign_leaves(planes, batch),
            )
            search_radius = (
                np.minimum(radius[batch_slice], top_k[0].max(axis=1)) * radius_factor
            )
            _update_nearest(
                top_k,
                batch,
                sites,
                sites_by_leaf,
                *_find_nearby_leaves(planes, batch, search_radius),
            )

    rows = cells = np.empty(0, dtype=np.int64)
    if cell_planes is not None and len(points):
        rows, cells = _find_nearby_leaves(
            cell_planes, points, distances.max(axis=1) * radius_factor
        )
    in_radius = np.isfinite(distances) & (distances <= radius[:, None])
    return pa.table(
        {
            **{column: query_table[column] for column in ("spot", "space", "point")},
            "distances": _to_list_array(distances[in_radius], in_radius.sum(axis=1)),
            "site_ids": _to_list_array(
                site_table["site_id"].to_numpy()[indices[in_radius]],
                in_radius.sum(axis=1),
            ),
            "radius": distances.max(axis=1),
            "visits": _to_list_array(
                cells[np.argsort(rows)].astype(np.int32),
                np.bincount(rows, minlength=len(points)),
            ),
        }
    )


def _update_nearest(
    top_k: tuple[np.ndarray, np.ndarray],
    points: np.ndarray,
    sites: np.ndarray,
    sites_by_leaf: dict[int, np.ndarray],
    rows: np.ndarray,
    leaves: np.ndarray,
) -> None:
    """Search each (row, leaf) pair, updating the distances and site indices in ``top_k`` in place."""
    distances, indices = top_k
    k = distances.shape[1]
    for leaf, query_rows in _group_by_key(rows, leaves):
        if leaf not in sites_by_leaf:
            continue
        # The matrix product only ranks the sites. Distances are computed from differences for numerical accuracy.
        centroid = sites[sites_by_leaf[leaf]].mean(axis=0)
        offsets = sites[sites_by_leaf[leaf]] - centroid
        scores = (offsets**2).sum(axis=1) - 2 * (
            points[query_rows] - centroid
        ) @ offsets.T
        nearest = sites_by_leaf[leaf][
            np.argpartition(scores, min(k, len(offsets)) - 1, axis=1)[:, :k]
        ]
        merged = np.c_[
            distances[query_rows],
            np.linalg.norm(sites[nearest] - points[query_rows, None], axis=2),
        ]
        top_positions = np.argsort(merged, axis=1)[:, :k]
        indices[query_rows] = np.take_along_axis(
            np.c_[indices[query_rows], nearest], top_positions, axis=1
        )
        distances[query_rows] = np.take_along_axis(merged, top_positions, axis=1)


def _group_by_key(
    values: np.ndarray, keys: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return zip(unique_keys.tolist(), np.split(values[order], starts[1:]), strict=False)


def _to_matrix(points: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = pc.list_flatten(points).to_numpy()
    return values.reshape(len(points), len(values) // max(len(points), 1))


def _to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(lengths)].astype(np.int32), values
    )
