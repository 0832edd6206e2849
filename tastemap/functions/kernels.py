"""Vectorised nearest-centre kernels for ``applyInPandas`` / ``mapInPandas``.

A listener with N seed entries has N/10 clusters, so assignment costs N^2/10 distance
evaluations for that listener. Evaluated row by row in higher-order SQL functions this
is interpreted code; here each group is one NumPy matrix computation. Groups are
bounded by the caller (salted by row count), so no group grows with the data.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Ship these kernels to Python workers by value, so tasks do not need tastemap installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows of a point block times centres times dimensions evaluated at once (memory bound).
_BLOCK_CELLS = 4_000_000


def _nearest_direct(points: np.ndarray, centers: np.ndarray, decimals: int) -> tuple[np.ndarray, np.ndarray]:
    n, k = len(points), len(centers)
    idx = np.empty(n, dtype=np.int64)
    dist = np.empty(n, dtype=np.float64)
    step = max(1, _BLOCK_CELLS // max(1, k * points.shape[1]))
    for s in range(0, n, step):
        block = points[s:s + step]
        d = np.sqrt(((block[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2))
        i = np.argmin(np.round(d, decimals), axis=1)
        idx[s:s + step] = i
        dist[s:s + step] = d[np.arange(len(block)), i]
    return idx, dist


def nearest(points: np.ndarray, centers: np.ndarray, decimals: int = 9,
            direct_below: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest centre (ties within ``decimals`` to the lower index) and its distance.

    Few centres are compared directly. Many centres are ranked by the expanded form
    ``|x|^2 - 2 x.c + |c|^2`` (one matrix product); a row whose best value has no rival
    within a tolerance far above that form's rounding error keeps it, with the exact
    distance recomputed; rows with near-ties are decided on exact distances with the
    rounding and tie rule.
    """
    n, k = len(points), len(centers)
    if n == 0:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.float64)
    if k <= direct_below:
        return _nearest_direct(points, centers, decimals)
    idx = np.empty(n, dtype=np.int64)
    dist = np.empty(n, dtype=np.float64)
    c2 = (centers ** 2).sum(axis=1)
    step = max(1, (_BLOCK_CELLS * 4) // k)
    for s in range(0, n, step):
        x = points[s:s + step]
        x2 = (x ** 2).sum(axis=1)
        approx = x2[:, None] - 2.0 * (x @ centers.T) + c2[None, :]
        best = approx.argmin(axis=1)
        low = approx[np.arange(len(x)), best]
        tol = 1e-7 * (1.0 + np.abs(low) + x2 + c2[best])
        near = approx <= (low + tol)[:, None]
        chosen = best.copy()
        for r in np.nonzero(near.sum(axis=1) > 1)[0]:
            cand = np.nonzero(near[r])[0]
            key = np.round(np.sqrt(((x[r] - centers[cand]) ** 2).sum(axis=1)), decimals)
            chosen[r] = cand[key == key.min()].min()
        idx[s:s + step] = chosen
        dist[s:s + step] = np.sqrt(((x - centers[chosen]) ** 2).sum(axis=1))
    return idx, dist


def contenders(points: np.ndarray, centers: np.ndarray, n: int) -> np.ndarray:
    """Points, in ascending order, among which are the ``n`` nearest of each centre's own points.

    A point is a centre's own if no other centre is nearer; see :func:`nearest`, which settles the
    rest for the few points that are returned. Squared distances come from one matrix product, and
    tolerances are far above its rounding error. Points whose nearest centre is in doubt are always returned.
    """
    found, c2 = [], (centers ** 2).sum(axis=1)
    step = max(1, _BLOCK_CELLS // max(1, len(centers)))
    for s in range(0, len(points) if len(centers) else 0, step):
        x = points[s:s + step]
        x2 = (x ** 2).sum(axis=1)
        approx = (-2.0 * centers) @ x.T
        approx += c2[:, None]
        low = approx.min(axis=0)
        tol = 1e-7 * (1.0 + np.abs(low + x2) + x2 + c2.max())
        center, point = np.nonzero(approx <= low + tol)
        keep = np.bincount(point, minlength=len(x)) > 1
        sure = ~keep[point]
        center, point = center[sure], point[sure]
        if len(point):
            square = (low + x2)[point]
            first = np.flatnonzero(np.r_[True, center[1:] != center[:-1]])
            size = np.diff(np.r_[first, len(center)])
            left, last = square.copy(), None
            for _ in range(n):  # the least square that is left of each centre, n times
                last = np.repeat(np.minimum.reduceat(left, first), size)
                left[left <= last] = np.inf
            keep[point[square <= last + 2 * tol[point]]] = True
        found.append(np.flatnonzero(keep) + s)
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def stack(column: pd.Series, dims: int) -> np.ndarray:
    """A column of equal-length arrays as an ``(n, dims)`` float matrix."""
    if len(column) == 0:
        return np.empty((0, dims))
    return np.stack(column.to_numpy()).astype(np.float64, copy=False)


# A component is added up as two integers, in units of 2**-24 and 2**-54, so sums never depend on their order.
_COARSE, _FINE = 24, 30


def exact_sums(points: np.ndarray, index: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of points of each of ``k`` clusters, and their sums in coarse and in fine units, as integers."""
    scaled = np.ldexp(points, _COARSE)
    coarse = np.floor(scaled)
    fine = np.rint(np.ldexp(scaled - coarse, _FINE))
    order, size = np.argsort(index, kind="stable"), np.bincount(index, minlength=k)
    some = np.flatnonzero(size)
    first, out = (np.cumsum(size) - size)[some], np.zeros((2, k, points.shape[1]), np.int64)
    for sums, values in zip(out, (coarse, fine)):
        if len(some):
            sums[some] = np.add.reduceat(values.astype(np.int64)[order], first, axis=0)
    return size, out[0], out[1]


def mean_of_sums(size, coarse, fine):
    """The mean behind sums of :func:`exact_sums`: for NumPy arrays and Spark columns of doubles alike."""
    return (coarse * 2.0 ** -_COARSE + fine * 2.0 ** -(_COARSE + _FINE)) / size


def sum_group(dims: int, decimals: int = 9):
    """Cogroup function: some points of a listener (``vec``), and the listener's centres (``cluster``, ``center``).

    Returns for each centre with points its user_id, cluster, number of points and their exact sums.
    """
    columns = ["user_id", "cluster", "points", "coarse", "fine"]

    def run(pts: pd.DataFrame, cs: pd.DataFrame) -> pd.DataFrame:
        if pts.empty or cs.empty:
            return pd.DataFrame(columns=columns)
        cs = cs.sort_values("cluster", kind="stable")
        points = stack(pts["vec"], dims)
        size, coarse, fine = exact_sums(points, nearest(points, stack(cs["center"], dims), decimals)[0], len(cs))
        some = np.flatnonzero(size)
        return pd.DataFrame({"user_id": pts["user_id"].iloc[0], "cluster": cs["cluster"].to_numpy()[some], "points": size[some],
                             "coarse": list(coarse[some]), "fine": list(fine[some])})
    return run


def assign_batches(model, dims: int, vec: str, decimals: int = 9):
    """``mapInPandas`` function: compare every row's ``vec`` with some centres of one model.

    ``model`` is a broadcast ``(clusters, centers)`` pair. Sets ``cluster`` and ``distance`` where a
    centre is nearer than the one found among earlier centres, and ``distance_to_first``, the
    distance to the very first centre. Earlier centres have lower clusters and win ties.
    """
    def run(batches):
        clusters, centers = model.value
        for pdf in batches:
            x = stack(pdf[vec], dims)
            idx, dist = nearest(x, centers, decimals)
            before = pdf["distance"].to_numpy(dtype=float)
            better = np.isnan(before) | (np.round(dist, decimals) < np.round(before, decimals))
            first = pdf["distance_to_first"].to_numpy(dtype=float)
            yield pdf.assign(cluster=np.where(better, clusters[idx], pdf["cluster"].fillna(-1)).astype("int32"),
                             distance=np.where(better, dist, before),
                             distance_to_first=np.where(np.isnan(first), np.sqrt(((x - centers[0]) ** 2).sum(axis=1)), first))
    return run


def lloyd_group(dims: int, rounds: int, decimals: int = 9):
    """``applyInPandas`` function: Lloyd's k-means for one listener whose rows fit one group.

    Input columns: user_id, id, seed_pos, raw, vec, k_used. Rows are put in (id,
    seed_pos) order first, so the start (the first K distinct raw vectors) and every
    sum are independent of how the rows arrived. Returns user_id, cluster, center, size.
    """
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["id", "seed_pos"], kind="stable").reset_index(drop=True)
        user_id, k = pdf["user_id"].iloc[0], int(pdf["k_used"].iloc[0])
        raw, vec = stack(pdf["raw"], dims), stack(pdf["vec"], dims)
        _, first = np.unique(raw, axis=0, return_index=True)
        centers = vec[np.sort(first)[:k]].copy()
        k = len(centers)
        idx = np.zeros(len(vec), dtype=np.int64)
        for _ in range(rounds):
            idx, _ = nearest(vec, centers, decimals)
            sizes, coarse, fine = exact_sums(vec, idx, k)
            moved = centers.copy()
            has = sizes > 0
            moved[has] = mean_of_sums(sizes[has, None], coarse[has], fine[has])
            if np.array_equal(moved, centers):
                break
            centers = moved
        sizes = np.bincount(idx, minlength=k)
        return pd.DataFrame({"user_id": user_id, "cluster": np.arange(k, dtype=np.int32),
                             "center": [c.tolist() for c in centers], "size": sizes.astype(np.int64)})
    return run


def nearest_of_others(dims: int, decimals: int = 9):
    """Cogroup function: some tracks of a listener, and some others, both with ``user_id``, ``id`` and ``vec``.

    Returns for each track which of the others is nearest, and its distance. Ties go to the smaller id.
    """
    columns = ["user_id", "id", "nearest_id", "distance"]

    def run(tracks: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if tracks.empty or others.empty:
            return pd.DataFrame(columns=columns)
        others = others.sort_values("id", kind="stable")
        index, distance = nearest(stack(tracks["vec"], dims), stack(others["vec"], dims), decimals)
        return pd.DataFrame({"user_id": tracks["user_id"].to_numpy(), "id": tracks["id"].to_numpy(),
                             "nearest_id": others["id"].to_numpy()[index], "distance": distance})
    return run
