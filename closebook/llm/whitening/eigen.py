"""Eigendecomposition of a scatter matrix via its Cholesky factor (Veselić and Hari, 1989).

If the matrix is ``L @ L.T`` and the columns of ``L`` are orthogonalized by rotations, their squared norms are the
eigenvalues and their directions are the eigenvectors. This preserves the relative accuracy of small eigenvalues,
which matters because whitening divides by them.
"""

from collections.abc import Iterator

import numpy as np

_EPSILON = np.finfo(float).eps
# A dimension is linearly dependent if its residual variance ratio is at most this value times the number of dimensions.
_ROUNDING_NOISE = 64 * _EPSILON


def decompose(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positive eigenvalues in descending order and their unit eigenvectors as columns.

    Each eigenvector's sign is chosen so that its largest-magnitude entry is positive.
    """
    columns = orthogonalise(pivoted_cholesky(scatter))
    norms = np.linalg.norm(columns, axis=0)
    signs = np.where(
        columns.max(axis=0, initial=0) >= -columns.min(axis=0, initial=0), 1, -1
    )
    descending_order = np.argsort(-norms, kind="stable")
    return norms[descending_order] ** 2, (columns * signs / norms)[:, descending_order]


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """Return a Cholesky factor of shape (size, rank), which is triangular when its rows are in pivot order."""
    size = len(scatter)
    factor = np.zeros((size, size))
    residual = scatter.diagonal().copy()
    tolerance = residual * size * _ROUNDING_NOISE
    is_active = np.ones(size, bool)
    for rank in range(size):
        residual[residual <= tolerance] = 0
        pivot = np.argmax(residual)
        if not residual[pivot]:
            return factor[:, :rank]
        column = (
            scatter[:, pivot] - factor[:, :rank] @ factor[pivot, :rank]
        ) / np.sqrt(residual[pivot])
        factor[is_active, rank] = column[is_active]
        residual -= factor[:, rank] ** 2
        residual[pivot], is_active[pivot] = 0, False
    return factor


def orthogonalise(factor: np.ndarray) -> np.ndarray:
    """Apply one-sided Jacobi rotations to column pairs until all are orthogonal to working precision."""
    columns = factor.T.copy()
    has_rotated = True
    while has_rotated:
        has_rotated = False
        for left, right in _round_robin_pairs(len(columns)):
            a, b = columns[left], columns[right]
            aa = np.vecdot(a, a)
            bb = np.vecdot(b, b)
            ab = np.vecdot(a, b)
            needs_rotation = np.abs(ab) > len(factor) * _EPSILON * np.sqrt(
                aa
            ) * np.sqrt(bb)
            # Convergence requires the smaller of the two angles that orthogonalize a pair.
            angle = (
                needs_rotation
                * np.arctan2(2 * ab * np.where(aa < bb, -1, 1), np.abs(aa - bb))
                / 2
            )[:, None]
            columns[left], columns[right] = a * np.cos(angle) + b * np.sin(
                angle
            ), b * np.cos(angle) - a * np.sin(angle)
            has_rotated |= needs_rotation.any()
    return columns.T


def _round_robin_pairs(n_columns: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield rounds of disjoint index pairs that together cover each pair of columns exactly once."""
    indices = np.arange(n_columns)
    for round_index in range(n_columns):
        partners = (round_index - indices) % n_columns
        yield indices[indices < partners], partners[indices < partners]
