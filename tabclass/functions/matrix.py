"""NumPy kernels run inside Spark tasks on Arrow batches of one partition."""

from __future__ import annotations


import numpy as np
import pyarrow as pa

PAIR_SCHEMA = ("feature_a string, feature_b string, n long, sa double, sb double, "
               "saa double, sbb double, sab double, min_a double, max_a double, "
               "min_b double, max_b double")


def _matrix(batch: pa.RecordBatch, features: list[str]) -> np.ndarray:
    cols = [batch.column(batch.schema.get_field_index(c)).to_numpy(zero_copy_only=False)
            for c in features]
    return np.column_stack([np.asarray(c, dtype="float64") for c in cols]) if cols else \
        np.empty((batch.num_rows, 0))


def pairwise_moments(batches, features: list[str], centre: list[float]):
    """Partial pairwise-complete sums for every feature pair of one partition.

    Values are shifted by ``centre`` (global means) before summing so that covariances
    keep their precision.  Yields one Arrow batch with a row per unordered pair:
    count of rows where both are present, sums, sums of squares and products, and the
    extremes of each side over those rows (to detect constant columns exactly).
    """
    k = len(features)
    mu = np.asarray(centre, dtype="float64")
    n = np.zeros((k, k))
    sa = np.zeros((k, k))
    saa = np.zeros((k, k))
    sab = np.zeros((k, k))
    lo = np.full((k, k), np.inf)
    hi = np.full((k, k), -np.inf)
    for batch in batches:
        if batch.num_rows == 0:
            continue
        x = _matrix(batch, features)
        present = ~np.isnan(x)
        m = present.astype("float64")
        xs = np.where(present, x - mu, 0.0)
        n += m.T @ m
        sa += xs.T @ m            # sa[a, b]: sum of a over rows where a and b are present
        saa += (xs * xs).T @ m
        sab += xs.T @ xs
        for b in range(k):
            rows = present[:, b]
            if not rows.any():
                continue
            sub = np.where(present[rows], x[rows], np.nan)
            with np.errstate(all="ignore"):
                cmin = np.nanmin(np.where(np.isnan(sub), np.inf, sub), axis=0)
                cmax = np.nanmax(np.where(np.isnan(sub), -np.inf, sub), axis=0)
            lo[:, b] = np.minimum(lo[:, b], cmin)
            hi[:, b] = np.maximum(hi[:, b], cmax)
    out = {c: [] for c in ["feature_a", "feature_b", "n", "sa", "sb", "saa", "sbb", "sab",
                           "min_a", "max_a", "min_b", "max_b"]}
    for a in range(k):
        for b in range(a + 1, k):
            out["feature_a"].append(features[a])
            out["feature_b"].append(features[b])
            out["n"].append(int(n[a, b]))
            out["sa"].append(float(sa[a, b]))
            out["sb"].append(float(sa[b, a]))
            out["saa"].append(float(saa[a, b]))
            out["sbb"].append(float(saa[b, a]))
            out["sab"].append(float(sab[a, b]))
            out["min_a"].append(float(lo[a, b]))
            out["max_a"].append(float(hi[a, b]))
            out["min_b"].append(float(lo[b, a]))
            out["max_b"].append(float(hi[b, a]))
    yield pa.RecordBatch.from_pydict(out)


#: Distances that differ by this share at most are a tie.
TIE = 1e-9


def nearest_by_row(rows: np.ndarray, distance: np.ndarray, ids: np.ndarray, k: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the ``k`` nearest of each row, from the nearest on, and their ranks from 0; a distance
    within ``TIE`` of the next smaller one ties with it, and ties go by id."""
    order = np.lexsort((distance, rows))
    near, own = distance[order], rows[order]
    new = own[1:] != own[:-1]
    group = np.cumsum(np.append(False, new | (near[1:] > near[:-1] * (1 + TIE))))[: len(near)]
    order = order[np.lexsort((ids[order], group))]
    first = np.flatnonzero(np.append(True, new))[: len(near)]
    rank = np.arange(len(near)) - np.repeat(first, np.diff(np.append(first, len(near))))
    kept = slice(None) if k is None else rank < k
    return order[kept], rank[kept]


def rank_neighbours(distance: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Positions from the nearest on, as :func:`nearest_by_row` orders them."""
    return nearest_by_row(np.zeros(len(ids), dtype="int64"), distance, ids)[0]


def in_boxes(x: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """An order in which near rows stand together, and where each box of at most ``size`` rows starts."""
    boxes, todo = [], [np.arange(len(x))]
    while todo:
        rows = todo.pop()
        if len(rows) <= size:
            boxes.append(rows)
            continue
        values = x[rows, x[rows].std(axis=0).argmax()]
        cut = np.argpartition(values, len(rows) // 2)
        todo += [rows[cut[: len(rows) // 2]], rows[cut[len(rows) // 2:]]]
    return np.concatenate(boxes), np.cumsum([0, *map(len, boxes[:-1])])


#: Rows of a box of candidates, and most queries that look for their neighbours together.
BOX_ROWS, TOGETHER = 256, 64


def nearest_in_block(q_ids: np.ndarray, q: np.ndarray, c_ids: np.ndarray, c: np.ndarray, k: int,
                     exclude_self: bool = False, cells: int = 1 << 22, reach: np.ndarray | None = None):
    """Exact k nearest candidates of every query row within one block pair.

    Candidates lie in boxes.  The nearest box of a few queries that are close together tells
    how far their neighbours are at most, or ``reach`` does, and only boxes within that distance are
    searched.  There, candidates are screened with the fast expansion |q|^2 + |c|^2 - 2 q.c
    and a generous bound on its rounding error; survivors get their distance from directly
    summed squared differences (the expansion alone adds noise that reorders ties).  Order is that of
    :func:`nearest_by_row`.  With ``exclude_self`` a candidate with the
    query's own id is skipped.  Returns parallel arrays (query id, rank 1..k,
    candidate id, distance).
    """
    found = [(np.array([], "int64"), np.array([], "int32"), np.array([], "int64"), np.array([], "float64"))]
    if len(q_ids) == 0 or len(c_ids) == 0:
        return found[0]
    order, first = in_boxes(c, BOX_ROWS)
    c, c_ids, sizes = c[order], c_ids[order], np.diff(np.append(first, len(c)))
    low, high = np.minimum.reduceat(c, first, axis=0), np.maximum.reduceat(c, first, axis=0)
    cn = np.einsum("ij,ij->i", c, c)
    most = np.full(len(q), np.inf) if reach is None else reach
    q_order, q_first = in_boxes(q, max(1, min(TOGETHER, cells // len(c))))

    def squares(rows: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances of some queries and candidates, and how far rounding may put them off."""
        size = np.einsum("ij,ij->i", q[rows], q[rows])[:, None] + cn[near]
        d2 = size - 2.0 * (q[rows] @ c[near].T)
        if exclude_self:
            d2[q_ids[rows][:, None] == c_ids[near]] = np.inf
        return d2, 1e-9 * size.max(axis=1, keepdims=True) + 1e-300

    for rows in np.split(q_order, q_first[1:]):
        x = q[rows]
        gap = np.maximum(np.maximum(low - x.max(axis=0), x.min(axis=0) - high), 0)
        apart = np.einsum("ij,ij->i", gap, gap)
        middle = np.maximum(np.maximum(low - x.mean(axis=0), x.mean(axis=0) - high), 0)
        home = np.lexsort((np.einsum("ij,ij->i", middle, middle), apart))[0]
        d2, err = squares(rows, np.arange(first[home], first[home] + sizes[home]))
        limit = most[rows, None] ** 2 * (1 + 1e-7)
        if d2.shape[1] >= k:
            limit = np.minimum(limit, (np.partition(d2, k - 1, axis=1)[:, k - 1: k] + 2 * err) * (1 + 1e-7))
        near = np.flatnonzero(np.repeat(apart <= limit.max() * (1 + 1e-7), sizes))
        if len(near) == 0:
            continue
        d2, err = squares(rows, near)
        row, col = np.nonzero((d2 - err <= limit) & (d2 < np.inf))
        col, distance = near[col], np.empty(len(row))
        for s in range(0, len(row), 1 << 18):
            diff = c[col[s: s + (1 << 18)]] - x[row[s: s + (1 << 18)]]
            distance[s: s + (1 << 18)] = np.sqrt(np.einsum("ij,ij->i", diff, diff))
        best, rank = nearest_by_row(row, distance, c_ids[col], k)
        found.append((q_ids[rows[row[best]]], (rank + 1).astype("int32"), c_ids[col[best]], distance[best]))
    return tuple(np.concatenate(part) for part in zip(*found))
