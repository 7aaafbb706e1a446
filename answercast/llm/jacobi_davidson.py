"""Matrix-free solver for the leading eigenpairs of a symmetric matrix.

Implements the block Jacobi-Davidson method (Sleijpen and van der Vorst, 1996). Each matrix product is a full scan
of a distributed table, so all requested eigenpairs are refined together and share each scan.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

LinearOperator = Callable[[np.ndarray], np.ndarray]

# Extra eigenpairs to refine, which keeps the last requested ones separated from the rest of the spectrum.
_GUARD_PAIRS = 8
# Restart from the best Ritz vectors when the search space would exceed this many blocks.
_MAX_BLOCKS = 6
# Convergence tolerance, as a multiple of the double-precision rounding error of one matrix product.
_ROUNDING_ERROR_FACTOR = 8
# Relative residual tolerance for the inner solve of the correction equation.
_INNER_REDUCTION = 0.05


class Eigenpairs(NamedTuple):
    """Eigenvalues in descending order, unit eigenvectors as columns, and residual norms at the time of locking."""

    values: np.ndarray
    vectors: np.ndarray
    residuals: np.ndarray


def leading_eigenpairs(
    matmul: LinearOperator,
    dim: int,
    num_pairs: int,
    inner_steps: int = 6,
    max_iterations: int = 200,
) -> Eigenpairs:
    """Compute the `num_pairs` largest eigenpairs of the `dim` x `dim` positive semi-definite operator `matmul`.

    Each iteration computes the Ritz pairs of the search space, locks the leading ones whose residuals are within
    rounding error, and expands the space with a correction vector for each remaining active pair. Raises
    `ArithmeticError` instead of returning a partial result if too few pairs converge.
    """
    num_pairs, block_size = min(num_pairs, dim), min(num_pairs + _GUARD_PAIRS, dim)
    locked = Eigenpairs(np.zeros(0), np.zeros((dim, 0)), np.zeros(0))
    directions = np.random.default_rng(0).standard_normal((dim, block_size))
    for _ in range(max_iterations):
        basis = np.linalg.qr(np.hstack([locked.vectors, directions])).Q[
            :, len(locked.values) :
        ]
        products = _project_out(locked.vectors, matmul(basis))
        values, rotation = (
            array[..., ::-1] for array in np.linalg.eigh(basis.T @ products)
        )
        ritz = basis @ rotation
        residuals = products @ rotation - ritz * values
        norms = np.linalg.norm(residuals, axis=0)

        tolerance = (
            _ROUNDING_ERROR_FACTOR
            * np.finfo(float).eps
            * np.sqrt(dim)
            * locked.values.max(initial=values[0])
        )
        n_converged = int(np.cumprod(norms <= tolerance).sum())
        locked = Eigenpairs(
            *(
                np.hstack([old, new[..., :n_converged]])
                for old, new in zip(locked, (values, ritz, norms))
            )
        )
        if len(locked.values) >= num_pairs:
            top_indices = np.argsort(-locked.values, kind="stable")[:num_pairs]
            return Eigenpairs(*(array[..., top_indices] for array in locked))

        active = slice(n_converged, n_converged + block_size - len(locked.values))
        # Each Ritz value is within its residual norm of an eigenvalue. Shifting to the upper bound favours the largest.
        shifts = values[active] + norms[active]
        correction_op = _correction_operator(
            matmul, np.hstack([locked.vectors, ritz[:, active]]), shifts
        )
        corrections = minres(
            correction_op,
            -_project_out(ritz, residuals[:, active]),
            inner_steps,
            _INNER_REDUCTION,
        )
        directions = np.hstack(
            [
                ritz[:, n_converged : n_converged + (_MAX_BLOCKS - 1) * block_size],
                corrections,
            ]
        )
    raise ArithmeticError(
        f"only {len(locked.values)} of {num_pairs} eigenpairs converged in {max_iterations} iterations"
    )


def minres(
    matmul: LinearOperator, rhs: np.ndarray, steps: int, reduction: float = 0.0
) -> np.ndarray:
    """Solve one symmetric, possibly indefinite system per column of `rhs` with MINRES (Paige and Saunders, 1975).

    `matmul` applies each system's matrix to the corresponding column. The solver stops after `steps` iterations,
    or once every relative residual is at most `reduction`.
    """
    rhs_norm = residual = np.linalg.norm(rhs, axis=0)
    v, beta = _safe_divide(rhs, rhs_norm), 0.0
    solution = v_prev = direction = prev_direction = np.zeros_like(rhs)
    (cosine, sine), (prev_cosine, prev_sine) = (1.0, 0.0), (1.0, 0.0)
    for _ in range(steps):
        v_next = matmul(v) - beta * v_prev
        alpha = (v * v_next).sum(axis=0)
        v_next -= alpha * v
        beta_next = np.linalg.norm(v_next, axis=0)

        # Apply the previous two Givens rotations to the new column of the Lanczos tridiagonal matrix.
        superdiag2 = prev_sine * beta
        rotated_beta = prev_cosine * beta
        superdiag1 = cosine * rotated_beta + sine * alpha
        diag = cosine * alpha - sine * rotated_beta
        pivot = np.hypot(diag, beta_next)
        prev_cosine = cosine
        prev_sine = sine
        cosine = _safe_divide(diag, pivot)
        sine = _safe_divide(beta_next, pivot)

        prev_direction, direction = direction, _safe_divide(
            v - superdiag1 * direction - superdiag2 * prev_direction, pivot
        )
        solution = solution + cosine * residual * direction
        residual = -sine * residual
        v_prev = v
        v = _safe_divide(v_next, beta_next)
        beta = beta_next
        if (np.abs(residual) <= reduction * rhs_norm).all():
            break
    return solution


def _correction_operator(
    matmul: LinearOperator, basis: np.ndarray, shifts: np.ndarray
) -> LinearOperator:
    """Return the shifted, projected operator of the correction equations. Its inputs must be orthogonal to `basis`."""
    return lambda vectors: _project_out(basis, matmul(vectors) - vectors * shifts)


def _project_out(orthonormal_basis: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return vectors - orthonormal_basis @ (orthonormal_basis.T @ vectors)


def _safe_divide(values: np.ndarray, divisors: np.ndarray) -> np.ndarray:
    """Divide elementwise, returning 0 where the divisor is 0 so that already solved systems stay unchanged."""
    return np.divide(values, divisors, out=np.zeros_like(values), where=divisors != 0)
