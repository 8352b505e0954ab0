"""Executor-side step of the k-nearest-neighbour search: match one cell's query points against their candidates."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from riskframe.functions.columns import APPLICANT_ID, IS_TRAIN, TARGET
from riskframe.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Maximum number of nearby query points that share one candidate list.
QUERY_BATCH_SIZE = 64
# Relative tolerance added to distance bounds, so that floating-point error never excludes a neighbour.
DISTANCE_TOLERANCE = 1e-9

# Columns describing a set of neighbours: maximum squared distance, id (for a single neighbour), count and defaults.
NEIGHBOUR_COLUMN_TYPES = {
    "square": "double",
    "neighbour": "bigint",
    "n": "bigint",
    "bad": "bigint",
}


def _split_query_batches(
    coords: np.ndarray, indices: np.ndarray
) -> Iterator[np.ndarray]:
    if len(indices) <= QUERY_BATCH_SIZE:
        yield indices
        return
    split_axis_values = coords[coords[:, indices].std(axis=1).argmax(), indices]
    for half in np.array_split(indices[split_axis_values.argsort()], 2):
        yield from _split_query_batches(coords, half)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances between two sets of points, each of shape ``(n_axes, n_points)``."""
    sq_dists = np.zeros((left.shape[1], right.shape[1]))
    diffs = np.empty_like(sq_dists)
    for left_values, right_values in zip(left, right):
        sq_dists += np.square(
            np.subtract(left_values[:, None], right_values, out=diffs), out=diffs
        )
    return sq_dists


def _kth_smallest(sq_dists: np.ndarray, k: int) -> np.ndarray:
    kth_index = min(k, sq_dists.shape[-1]) - 1
    return np.partition(sq_dists, kth_index, axis=-1)[..., kth_index]


def _find_candidates(
    query_coords: np.ndarray, point_coords: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices in ``point_coords`` that may be among the ``k`` nearest neighbours of any query point.

    The points closest to the query centroid bound each query's search radius. The triangle inequality then prunes
    most points, and one matrix product prunes those outside every search radius.
    """
    centroid = query_coords.mean(axis=1, keepdims=True)
    query_sq_dists = _squared_distances(centroid, query_coords)[0]
    point_sq_dists = _squared_distances(centroid, point_coords)[0]
    sq_radii = _kth_smallest(
        _squared_distances(
            query_coords,
            point_coords[:, point_sq_dists <= _kth_smallest(point_sq_dists, 3 * k)],
        ),
        k,
    )
    sq_bound = np.max(np.sqrt(sq_radii) + np.sqrt(query_sq_dists)) ** 2
    candidates = np.flatnonzero(point_sq_dists <= sq_bound * (1 + DISTANCE_TOLERANCE))
    excess = (-2 * (query_coords - centroid).T) @ (
        point_coords[:, candidates] - centroid
    )
    excess += (query_sq_dists - sq_radii)[:, None]
    return candidates[
        excess.min(axis=0) + point_sq_dists[candidates] <= sq_bound * DISTANCE_TOLERANCE
    ]


def _k_smallest_mask(sq_dists: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the ``k`` smallest finite entries in each row, breaking ties by lowest index."""
    thresholds = np.minimum(_kth_smallest(sq_dists, k), np.finfo(float).max)
    mask = sq_dists <= thresholds[:, None]
    extra_ties = mask.sum(axis=1) - k
    for row in np.flatnonzero(extra_ties > 0):
        mask[
            row, np.flatnonzero(sq_dists[row] == thresholds[row])[-extra_ties[row] :]
        ] = False
    return mask


def _search_query_batches(
    queries: pa.Table, points: pa.Table, axes: Sequence[str], k: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield query row indices and the ``NEIGHBOUR_COLUMN_TYPES`` columns per batch. ``points`` must be sorted by id."""
    query_coords, point_coords = (
        np.stack([table[axis].to_numpy() for axis in axes])
        for table in (queries, points)
    )
    point_ids = points["neighbour"].to_numpy()
    is_default = points[TARGET].to_numpy() == 1
    query_ids = queries[APPLICANT_ID].to_numpy()
    is_train = queries[IS_TRAIN].to_numpy()
    for indices in _split_query_batches(query_coords, np.arange(len(queries))):
        candidates = _find_candidates(query_coords[:, indices], point_coords, k + 1)
        is_self = (query_ids[indices, None] == point_ids[candidates]) & is_train[
            indices, None
        ]
        sq_dists = _squared_distances(
            query_coords[:, indices], point_coords[:, candidates]
        )
        sq_dists[is_self] = np.inf
        is_neighbour = _k_smallest_mask(sq_dists, k)
        if queries["parts"][0].as_py() == 1:
            max_sq_dists = np.where(is_neighbour, sq_dists, 0.0).max(axis=1)
            yield indices, max_sq_dists, np.zeros_like(indices), is_neighbour.sum(
                axis=1
            ), is_neighbour[:, is_default[candidates]].sum(axis=1)
        else:
            i, j = np.nonzero(is_neighbour | is_self)
            counts = is_neighbour[i, j].astype(np.int64)
            yield indices[i], sq_dists[i, j], point_ids[
                candidates[j]
            ], counts, counts * is_default[candidates[j]]


def find_nearest_neighbours(
    queries: pa.Table, points: pa.Table, axes: Sequence[str], k: int
) -> pa.Table:
    """Return each query's ``k`` nearest ``points`` as one aggregate row, or one row each if the search spans tasks."""
    if len(queries) and len(points):
        indices, *columns = map(
            np.concatenate,
            zip(*_search_query_batches(queries, points.sort_by("neighbour"), axes, k)),
        )
    else:
        indices = np.arange(len(queries))
        columns = [
            np.full(len(indices), np.inf),
            *np.zeros((3, len(indices)), np.int64),
        ]
    return pa.table(
        [*queries.take(indices).columns, *columns],
        [*queries.column_names, *NEIGHBOUR_COLUMN_TYPES],
    )
