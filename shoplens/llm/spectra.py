"""Eigendecomposition of a scatter matrix that grows one vector at a time.

The scatter of n vectors is the sum of (x - mean)(x - mean)'.  A further
vector changes it by one rank-one term, and so does joining two sets whose
means differ.  Adding rho * z z' to a diagonal matrix moves each eigenvalue to
a root of the secular equation 1 + rho * sum(z_j^2 / (d_j - x)) = 0, which has
exactly one root between neighbouring entries of the diagonal.  Entries that z
does not touch, and all but one of several equal entries, keep their
eigenvalue (deflation).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_EPSILON = np.finfo(np.float64).eps
#: Newton steps or halvings at most; about ten bring all roots to double precision.
STEPS = 400


def _secular_roots(d: np.ndarray, z2: np.ndarray) -> np.ndarray:
    """The distances root_i - d_j for ascending distinct ``d`` and squares ``z2`` above zero.

    Each root is sought as a distance from the nearer end of its interval, so
    that differences to that end keep their relative precision.
    """
    count = len(d)
    width = np.append(np.diff(d), z2.sum())
    half = width / 2
    middle = 1 + (z2 / (d - d[:, None] - half[:, None])).sum(axis=1)
    near = np.where((middle >= 0) | (np.arange(count) == count - 1), np.arange(count), np.minimum(np.arange(count) + 1, count - 1))
    own = near == np.arange(count)
    poles = d - d[near][:, None]
    rows = np.arange(count)
    weight = z2[near]
    others = np.tile(z2, (count, 1))
    others[rows, near] = 0.0
    poles[rows, near] = np.inf
    low = np.where(own, 0.0, -half)
    high = np.where(own, np.where(rows == count - 1, width, half), 0.0)
    x = (low + high) / 2
    last_step = high - low
    # With the near pole multiplied away, the root solves x * rest(x) = weight.
    for _ in range(STEPS):
        parts = others / (poles - x[:, None])
        rest = 1 + parts.sum(axis=1)
        value = x * rest - weight
        slope = rest + x * (parts / (poles - x[:, None])).sum(axis=1)
        above = np.where(x > 0, value, -value) < 0  # the root lies above x
        low, high = np.where(above, x, low), np.where(above, high, x)
        with np.errstate(divide="ignore", invalid="ignore"):
            following = x - value / slope
        settled = (np.abs(following - x) <= 64 * _EPSILON * np.abs(x)) | (value == 0)
        if settled.all():
            break
        good = (following > low) & (following < high) & (np.abs(following - x) <= last_step / 2)
        following = np.where(settled, x, np.where(good, following, (low + high) / 2))
        last_step = np.where(settled, last_step, np.abs(following - x))
        x = following
    poles[rows, near] = 0.0
    return x[:, None] - poles


def update_diagonal(d: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, ascending, and eigenvectors of diag(d) + z z' for ascending ``d``."""
    count, z = len(d), z.copy()
    basis = np.eye(count)
    size = max(np.abs(d).max(), float(z @ z))
    small = 8 * _EPSILON * size
    last = -1
    for j in np.flatnonzero(np.abs(z) * np.sqrt(size) > small):
        if last >= 0 and d[j] - d[last] <= small:
            # Turn two equal entries so that z touches only the second.
            length = np.hypot(z[last], z[j])
            c, s = z[j] / length, z[last] / length
            basis[:, [last, j]] = basis[:, [last, j]] @ np.array([[c, s], [-s, c]])
            z[last], z[j] = 0.0, length
        last = j
    active = np.flatnonzero(np.abs(z) * np.sqrt(size) > small)
    values = d.copy()
    if len(active):
        own = d[active]
        gaps = _secular_roots(own, z[active] ** 2)
        values[active] = own + np.diagonal(gaps)
        # The vector that has exactly these roots gives orthogonal eigenvectors.
        apart = own[None, :] - own[:, None]
        np.fill_diagonal(apart, 1.0)
        ratio = gaps.T / apart
        exact = np.sqrt(np.abs(np.prod(ratio, axis=1))) * np.sign(z[active])
        vectors = exact / gaps
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        basis[:, active] = basis[:, active] @ vectors.T
    order = np.argsort(values, kind="stable")
    return values[order], basis[:, order]


@dataclass
class Spectrum:
    """Number, mean and scatter of some vectors, the scatter as eigenvalues (ascending) and eigenvectors."""

    count: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, dimensions: int) -> Spectrum:
        return cls(0, np.zeros(dimensions), np.zeros(dimensions), np.eye(dimensions))

    def add_term(self, x: np.ndarray) -> None:
        """Add x x' to the scatter."""
        if x.any():
            self.values, turn = update_diagonal(self.values, self.vectors.T @ x)
            self.vectors = self.vectors @ turn

    def _join(self, count: int, mean: np.ndarray, terms: np.ndarray) -> None:
        for x in terms:
            self.add_term(x)
        total = self.count + count
        if self.count and count:
            self.add_term(np.sqrt(self.count * count / total) * (mean - self.mean))
        self.mean = self.mean + (mean - self.mean) * (count / total)
        self.count = total

    def add_vectors(self, rows: np.ndarray) -> None:
        """Add vectors.  More of them than dimensions are first condensed to as many with the same scatter."""
        if len(rows):
            mean = rows.mean(axis=0)
            centred = rows - mean
            self._join(len(rows), mean, np.linalg.qr(centred, mode="r") if len(rows) > rows.shape[1] else centred)

    def add_spectrum(self, other: Spectrum) -> None:
        """Add the vectors that another spectrum stands for, one eigenvector after the other."""
        if other.count:
            self._join(other.count, other.mean, (np.sqrt(np.maximum(other.values, 0)) * other.vectors).T)
