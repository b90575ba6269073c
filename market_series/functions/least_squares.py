"""Distributed least squares using compact, mergeable summaries that tasks compute independently.

A summary stores the triangular QR factor of the centred rows rather than their covariances, as in
TSQR (Demmel et al., 2012). Price features are nearly collinear and volumes are far larger in scale,
so the normal equations, which square the condition number, would lose most coefficient precision.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Variation below this fraction of a feature's norm is treated as floating-point noise.
NOISE_TOLERANCE = 1e-12
# Features whose null-space weight is below this are not part of any linear dependency.
NULL_SPACE_TOLERANCE = 1e-9


class LinearModel(NamedTuple):
    """A linear model with one coefficient per feature."""

    coefficients: np.ndarray
    intercept: float


class Summary(NamedTuple):
    """Sufficient statistics for a least-squares fit. The last column is the label."""

    n: int
    mean: np.ndarray
    factor: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray) -> "Summary":
        """Summarise a matrix. Like SQL's regression aggregates, this skips incomplete rows."""
        rows = rows[np.isfinite(rows).all(axis=1)]
        if not len(rows):
            return cls(0, np.zeros(rows.shape[1]), rows)
        # Subtract the first row so constant columns centre to exactly zero.
        offsets = rows - rows[0]
        mean_offset = offsets.mean(axis=0)
        return cls(
            len(rows),
            rows[0] + mean_offset,
            np.linalg.qr(offsets - mean_offset, mode="r"),
        )

    @classmethod
    def merge(cls, partials: Sequence["Summary"]) -> "Summary":
        """Merge partial summaries into a single summary of all their rows."""
        partials = [part for part in partials if part.n] or partials[:1]
        if len(partials) == 1:
            return partials[0]
        counts = np.array([part.n for part in partials])
        offsets = np.array([part.mean for part in partials]) - partials[0].mean
        mean_offset = counts @ offsets / counts.sum()
        correction = np.sqrt(counts)[:, None] * (offsets - mean_offset)
        factor = np.linalg.qr(
            np.vstack([*(part.factor for part in partials), correction]), mode="r"
        )
        return cls(int(counts.sum()), partials[0].mean + mean_offset, factor)

    def fit(self, penalty: float = 0.0) -> LinearModel:
        """Regress the label on the features, with an intercept.

        Without a penalty this returns the minimum-norm ordinary least squares solution. With a
        penalty it runs ridge regression on standardised features. Constant features get
        coefficient 0, and empty input gives an all-zero model.
        """
        design = self.factor[:, :-1]
        label = self.factor[:, -1]
        centred_norms = np.linalg.norm(design, axis=0)
        norms = np.hypot(centred_norms, math.sqrt(self.n) * self.mean[:-1])
        varying = centred_norms > NOISE_TOLERANCE * norms
        coefficients = np.zeros(len(centred_norms))
        if varying.any() and penalty:
            coefficients[varying] = _solve_ridge(
                design[:, varying], label, centred_norms[varying], penalty
            )
        elif varying.any():
            coefficients[varying] = _solve_minimum_norm(
                design[:, varying], label, norms[varying]
            )
        return LinearModel(
            coefficients, float(self.mean[-1] - self.mean[:-1] @ coefficients)
        )

    def squared_error(self, model: LinearModel) -> float:
        """Return the model's sum of squared errors (SSE) on the summarised rows."""
        weights = np.append(model.coefficients, -1.0)
        residual = self.factor @ weights
        return float(
            residual @ residual + self.n * (self.mean @ weights + model.intercept) ** 2
        )

    def label_scatter(self) -> float:
        """Return the labels' total sum of squares (SST), which is exactly 0 if all are equal."""
        return float(self.factor[:, -1] @ self.factor[:, -1])


def _solve_ridge(
    design: np.ndarray, label: np.ndarray, norms: np.ndarray, penalty: float
) -> np.ndarray:
    scaled = design / norms
    gram = scaled.T @ scaled + penalty * np.eye(len(norms))
    return np.linalg.solve(gram, scaled.T @ label) / norms


def _solve_minimum_norm(
    design: np.ndarray, label: np.ndarray, norms: np.ndarray
) -> np.ndarray:
    """Return the least-squares solution with minimum norm in the original feature units.

    Rank is estimated after scaling the features to equalise their floating-point noise.
    """
    u, singular_values, vt = np.linalg.svd(design / norms)
    rank = np.count_nonzero(singular_values > NOISE_TOLERANCE)
    coefficients = (label @ u[:, :rank] / singular_values[:rank]) @ vt[:rank] / norms
    if rank == len(norms):
        return coefficients
    null_space = vt[rank:]
    is_collinear = np.linalg.norm(null_space, axis=0) > NULL_SPACE_TOLERANCE
    null_basis = (null_space * is_collinear / norms).T
    return coefficients - null_basis @ (np.linalg.pinv(null_basis) @ coefficients)
