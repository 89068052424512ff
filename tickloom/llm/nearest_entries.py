"""Track each point's nearest codebook entry across iterations using norm-of-sum bounds.

Each point has an upper bound on the distance to its assigned entry and, per group of entries, a
lower bound on the distance to the other entries in that group. Bounds are not loosened on each
iteration. Each stores its last exact value and that iteration's number, and is adjusted by the net
displacement of the entries since then. This is the norm of the sum of their updates, which never
exceeds the sum of the norms (Newling and Fleuret, 2016). Only unpruned groups are rescanned.
"""

import numpy as np

N_GROUPS = 8

BOUNDS_DTYPE = np.dtype(
    [
        ("entry", np.uint8),
        ("upper", np.float32),
        ("upper_stamp", np.uint8),
        ("lower", np.float32, N_GROUPS),
        ("lower_stamp", np.uint8, N_GROUPS),
    ]
)

# Allow for rounding error in the stored bounds, so that a tie always triggers a scan.
_TOLERANCE = 1e-6
_MAX_DISTANCE = np.iinfo(np.int64).max


def squared_errors(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Return the squared distance from each integer point to its corresponding entry."""
    diffs = points.astype(np.int64) - entries
    return np.einsum("...i,...i", diffs, diffs)


def _squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances, using faster float64 products when they are exact."""
    point_sq_norms = squared_errors(points, 0)
    entry_sq_norms = squared_errors(entries, 0)
    dtype = (
        np.float64
        if max(point_sq_norms.max(), entry_sq_norms.max()) < 2**52
        else np.int64
    )
    products = (points.astype(dtype) @ entries.T.astype(dtype)).astype(np.int64)
    return point_sq_norms[:, None] + entry_sq_norms - 2 * products


class CodebookHistory:
    """All versions of a codebook so far, as integers indexed by iteration, entry and component."""

    def __init__(self, versions: np.ndarray):
        self.step = len(versions) - 1
        self.entries = versions[-1]
        self.group_size = -(-len(self.entries) // N_GROUPS)
        self.firsts = np.arange(0, len(self.entries), self.group_size)
        self.moved = np.sqrt(squared_errors(versions, self.entries)) * (1 + _TOLERANCE)
        self.group_moved = np.maximum.reduceat(self.moved, self.firsts, axis=1)

    def assign(self, points: np.ndarray, bounds: np.ndarray) -> int:
        """Update `bounds` in place for the latest codebook and return the number of group scans.

        Sets `entry` to the nearest entry (lowest index on ties). All-zero bounds prune nothing.
        """
        groups = np.arange(len(self.firsts))
        lower = bounds["lower"][:, groups] * (1 - _TOLERANCE)
        lower = lower - self.group_moved[bounds["lower_stamp"][:, groups], groups]
        upper = (
            bounds["upper"] * (1 + _TOLERANCE)
            + self.moved[bounds["upper_stamp"], bounds["entry"]]
        )

        candidates = np.flatnonzero(lower.min(axis=1) <= upper)
        distances = np.sqrt(
            squared_errors(
                points[candidates], self.entries[bounds["entry"][candidates]]
            )
        )
        bounds["upper"][candidates], bounds["upper_stamp"][candidates] = (
            distances,
            self.step,
        )

        scan_mask = lower[candidates] <= distances[:, None]
        needs_scan = scan_mask.any(axis=1)
        rows = candidates[needs_scan]
        scan_mask = scan_mask[needs_scan]
        # Scan the current entry's group too: after a reassignment, its bound must cover that entry.
        scan_mask[np.arange(len(rows)), bounds["entry"][rows] // self.group_size] = True
        bounds[rows] = self._rescanned(points[rows], bounds[rows], scan_mask)
        return int(scan_mask.sum())

    def _rescanned(
        self, points: np.ndarray, bounds: np.ndarray, scan_mask: np.ndarray
    ) -> np.ndarray:
        nearest, second_nearest, entry = np.full((3, *scan_mask.shape), _MAX_DISTANCE)
        for group in np.flatnonzero(scan_mask.any(axis=0)):
            rows = np.flatnonzero(scan_mask[:, group])
            start = self.firsts[group]
            sq_distances = _squared_distances(
                points[rows], self.entries[start:][: self.group_size]
            )
            group_best = np.arange(len(rows)), sq_distances.argmin(axis=1)
            entry[rows, group], nearest[rows, group] = (
                start + group_best[1],
                sq_distances[group_best],
            )
            sq_distances[group_best] = _MAX_DISTANCE
            second_nearest[rows, group] = sq_distances.min(axis=1)

        overall_best = np.arange(len(points)), nearest.argmin(axis=1)
        bounds["entry"], bounds["upper"] = entry[overall_best], np.sqrt(
            nearest[overall_best]
        )
        nearest[overall_best] = second_nearest[overall_best]
        scanned = np.nonzero(scan_mask)
        bounds["lower"][scanned] = np.sqrt(nearest[scanned])
        bounds["lower_stamp"][scanned] = self.step
        return bounds
