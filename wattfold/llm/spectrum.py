"""Compute the leading eigenpairs of a symmetric matrix by spectrum slicing.

By Sylvester's law of inertia, the number of eigenvalues above a shift equals the number of positive pivots in
the LDL' factorization of the shifted matrix. These counts isolate each target eigenvalue in an interval,
Rayleigh quotient iteration converges to it cubically, and two more counts verify its index.

The matrix is first reduced to tridiagonal form. This preserves the counts and makes every factorization
linear-time and stable without pivoting (Parlett, "The Symmetric Eigenvalue Problem", 1980).
"""

from collections.abc import Iterator
from itertools import islice
from math import copysign

import numpy as np

EPSILON = float(np.finfo(float).eps)
# Each iteration also bisects the interval, so after about 53 its midpoint is accurate to machine precision.
BISECTION_STEPS = 60
MAX_ITERATIONS = 100


class Spectrum:
    """Eigensolver for a finite symmetric matrix. Eigenvalues are indexed from 1 in descending order."""

    def __init__(self, matrix: np.ndarray):
        # Upper bound on the spectral radius, used to normalize the matrix for all computations below.
        self.bound = float(np.abs(matrix).sum(axis=1).max(initial=0)) or 1.0
        self._diagonal, self._beside, self._mirrors = _tridiagonalize(
            matrix / self.bound
        )
        self._tolerance = 16 * len(matrix) * EPSILON

    def count_above(self, threshold: float) -> int:
        """Return the number of eigenvalues greater than ``threshold``."""
        return self._inertia(threshold / self.bound)

    def leading(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``count`` eigenvalues and unit eigenvectors (as columns, largest-magnitude entry positive).

        Repeated eigenvalues get a deterministic orthonormal basis of their eigenspace.
        """
        values, vectors = np.zeros(count), np.zeros((len(self._diagonal), count))
        for i in range(count):
            values[i], vectors[:, i] = self._eigenpair(i + 1, vectors[:, :i])
        for reflector in reversed(self._mirrors):
            vectors[-len(reflector) :] -= 2 * np.outer(
                reflector, reflector @ vectors[-len(reflector) :]
            )
        vectors *= [np.sign(vector[np.abs(vector).argmax()]) for vector in vectors.T]
        return np.minimum.accumulate(values) * self.bound, vectors

    def _eigenpair(self, index: int, basis: np.ndarray) -> tuple[float, np.ndarray]:
        vector = np.random.default_rng(index).normal(size=len(basis))
        value = np.nan
        converged_steps = 0
        for step, (low, high) in enumerate(
            islice(self._isolating_intervals(index), MAX_ITERATIONS)
        ):
            # A Rayleigh quotient outside the interval is converging to a different eigenvalue.
            shift = (
                value
                if low - self._tolerance <= value <= high + self._tolerance
                else (low + high) / 2
            )
            vector = _orthonormalize(self._solve(shift, vector), basis)
            product = self._times(vector)
            value = float(vector @ product)
            residual = product - value * vector
            # For clustered eigenvalues, each solve amplifies errors in earlier eigenvectors, limiting the accuracy.
            tolerance = (
                self._tolerance if step < BISECTION_STEPS else self._error(index)
            )
            # Ignore the residual along earlier eigenvectors: it comes from their error and cannot be reduced here.
            converged = (
                np.linalg.norm(residual - basis @ (basis.T @ residual)) <= tolerance
            )
            # One extra iteration makes the vector accurate enough to orthogonalize later ones against.
            converged_steps = (
                converged_steps + 1
                if converged and self._is_numbered(value, index)
                else 0
            )
            if converged_steps == 2:
                return value, vector
        raise ArithmeticError(f"eigenvalue {index} could not be certified")

    def _isolating_intervals(self, index: int) -> Iterator[tuple[float, float]]:
        """Yield shrinking intervals that contain eigenvalue ``index`` and no other numerically distinct eigenvalue."""
        low = -2.0
        high = 2.0
        count_above_low = len(self._diagonal)
        count_above_high = 0
        while True:
            if count_above_low - count_above_high == 1 or high - low <= self._tolerance:
                yield low, high
            mid = (low + high) / 2
            if (count_above_mid := self._inertia(mid)) >= index:
                low, count_above_low = mid, count_above_mid
            else:
                high, count_above_high = mid, count_above_mid

    def _is_numbered(self, value: float, index: int) -> bool:
        """Return whether ``value`` is within the error bound of eigenvalue ``index``."""
        return (
            self._inertia(value + self._error(index))
            < index
            <= self._inertia(value - self._error(index))
        )

    def _error(self, index: int) -> float:
        """Return the rounding error bound for eigenvalue ``index``, including error from earlier eigenpairs."""
        return 2 * index * self._tolerance

    def _inertia(self, shift: float) -> int:
        """Count the positive pivots in the LDL' factorization of the matrix minus ``shift`` times the identity."""
        num_positive, pivot = 0, 1.0
        for diag, off_diag_sq in zip(
            (self._diagonal - shift).tolist(), [0.0, *(self._beside**2).tolist()]
        ):
            pivot = diag - off_diag_sq / pivot
            if abs(pivot) < EPSILON**2:
                pivot = -(EPSILON**2)
            num_positive += pivot > 0
        return num_positive

    def _solve(self, shift: float, rhs: np.ndarray) -> np.ndarray:
        """Solve the shifted system with partial pivoting. Inverse iteration relies on it being nearly singular."""
        off_diag = self._beside.tolist()
        (_, diag, super1, b), *rows = zip(
            [0.0, *off_diag], (self._diagonal - shift).tolist(), [*off_diag, 0.0], rhs
        )
        active_row, upper = (diag, super1, 0.0, b), []
        for row in rows:
            pivot, other = (
                (row, active_row)
                if abs(row[0]) > abs(active_row[0])
                else (active_row, row)
            )
            factor = other[0] / pivot[0] if pivot[0] else 0.0
            upper.append(pivot)
            active_row = (
                other[1] - factor * pivot[1],
                other[2] - factor * pivot[2],
                0.0,
                other[3] - factor * pivot[3],
            )
        solution = [0.0, 0.0]
        for diag, super1, super2, b in reversed([*upper, active_row]):
            solution.append(
                (b - super1 * solution[-1] - super2 * solution[-2])
                / copysign(max(abs(diag), EPSILON), diag)
            )
        return np.array(solution[:1:-1])

    def _times(self, vector: np.ndarray) -> np.ndarray:
        product = self._diagonal * vector
        product[1:] += self._beside * vector[:-1]
        product[:-1] += self._beside * vector[1:]
        return product


def _tridiagonalize(
    matrix: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Reduce in place; return the diagonal, off-diagonal and Householder reflectors for the trailing coordinates."""
    off_diag = np.zeros(max(len(matrix) - 1, 0))
    reflectors = []
    for step in range(len(off_diag)):
        column = matrix[step + 1 :, step].copy()
        submatrix = matrix[step + 1 :, step + 1 :]
        if np.abs(column[1:]).max(initial=0) < EPSILON**2:
            off_diag[step] = column[0]
            continue
        off_diag[step] = -copysign(np.linalg.norm(column), column[0])
        column[0] -= off_diag[step]
        reflector = column / np.linalg.norm(column)
        product = 2 * (submatrix @ reflector)
        update_vectors = np.array(
            [reflector, product - (reflector @ product) * reflector]
        )
        submatrix -= update_vectors.T @ update_vectors[[1, 0]]
        reflectors.append(reflector)
    return matrix.diagonal().copy(), off_diag, reflectors


def _orthonormalize(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    # The second Gram-Schmidt pass removes the rounding error left by the first.
    for _ in range(2):
        vector = vector - basis @ (basis.T @ vector)
    return vector / np.linalg.norm(vector)
