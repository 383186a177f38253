"""Exact k-nearest-neighbor search for a batch of queries.

Matrix multiplication computes all squared distances in a block quickly, but with a bounded
rounding error. These estimates are therefore used only to prune pairs that cannot be in a query's
top k. Distances for the remaining candidates are recomputed from the vector differences.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from pantrylens.llm.arrays import offsets_to_row_indices, run_bounds

# Maximum number of distance estimates or candidate vector components computed per batch.
_MAX_ELEMENTS_PER_BATCH = 1 << 19


def find_nearest_in_blocks(
    query_ids: np.ndarray,
    queries: np.ndarray,
    point_ids: np.ndarray,
    points: np.ndarray,
    blocks: Iterable[tuple[np.ndarray, np.ndarray]],
    k: int,
) -> pa.RecordBatch:
    """Return ``query_id``, ``vec_id`` and ``score`` for each query's ``k`` nearest candidates.

    A block holds row indices into ``queries`` and into ``points``, and every query-point pair in it
    is compared. A pair must not appear in more than one block. Ties are broken by the smaller id.
    """
    query_idx, point_idx = _prune_candidates(queries, points, blocks, k)
    scores = np.zeros(len(query_idx))
    batch_size = max(_MAX_ELEMENTS_PER_BATCH // points.shape[1], 1)
    for start in range(0, len(query_idx), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = np.sqrt(
            np.square(points[point_idx[batch]] - queries[query_idx[batch]]).sum(axis=1)
        )

    order = np.lexsort((point_ids[point_idx], scores, query_idx))
    bounds = run_bounds(query_idx[order])
    top_k = order[np.arange(len(order)) - bounds[offsets_to_row_indices(bounds)] < k]
    columns = [query_ids[query_idx[top_k]], point_ids[point_idx[top_k]], scores[top_k]]
    return pa.record_batch(columns, ["query_id", "vec_id", "score"])


@np.errstate(over="ignore", invalid="ignore")
def _prune_candidates(
    queries: np.ndarray,
    points: np.ndarray,
    blocks: Iterable[tuple[np.ndarray, np.ndarray]],
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Keep pairs whose distance lower bound is at most the query's k-th smallest upper bound."""
    queries = queries - points[0]
    points = points - points[0]
    query_sq_norms = np.square(queries).sum(axis=1)
    point_sq_norms = np.square(points).sum(axis=1)
    relative_error = 4 * (points.shape[1] + 4) * np.finfo(float).eps
    upper_bounds = np.full((len(queries), k), np.inf)
    candidates = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    for query_rows, point_rows in blocks:
        batch_size = max(_MAX_ELEMENTS_PER_BATCH // len(point_rows), 1)
        for batch in (
            query_rows[i : i + batch_size]
            for i in range(0, len(query_rows), batch_size)
        ):
            sq_norm_sums = query_sq_norms[batch, None] + point_sq_norms[point_rows]
            estimates = sq_norm_sums - 2 * queries[batch] @ points[point_rows].T
            errors = relative_error * sq_norm_sums + np.finfo(float).tiny
            merged_bounds = np.hstack([upper_bounds[batch], estimates + errors])
            upper_bounds[batch] = np.partition(merged_bounds, k - 1, axis=1)[:, :k]
            lower_bounds = estimates - errors
            # Use a negated > rather than <= so that NaNs caused by overflow never prune a pair.
            row, column = np.nonzero(~(lower_bounds > upper_bounds[batch, -1:]))
            candidates.append(
                (batch[row], point_rows[column], lower_bounds[row, column])
            )
    query_idx, point_idx, lower_bounds = map(np.concatenate, zip(*candidates))
    keep_mask = ~(lower_bounds > upper_bounds[query_idx, -1])
    return query_idx[keep_mask], point_idx[keep_mask]
