"""Spark literals and a linear solver for parameter vectors with one entry per model."""

from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import array_remove, lit, split

# Exact arithmetic needs at most one iteration per unknown; allow extra for rounding error.
STEPS_PER_UNKNOWN = 20


def literal_vector(values: Iterable[float]) -> Column:
    """Build a literal array of doubles, sent to the JVM as one string rather than per element."""
    serialised = " ".join(repr(float(value)) for value in values)
    return array_remove(split(lit(serialised), " "), "").cast("array<double>")


def conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    target: np.ndarray,
    diagonal: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Solve a positive definite system by matrix-free, Jacobi-preconditioned conjugate gradient.

    Stops once the residual norm is at most ``tolerance``. Raises ``ArithmeticError`` if the
    iteration limit is reached first.
    """
    solution, residual = np.zeros_like(target), target
    direction = residual / diagonal
    rho = residual @ direction
    iterations_left = STEPS_PER_UNKNOWN * len(target)
    while np.linalg.norm(residual) > tolerance:
        if (iterations_left := iterations_left - 1) < 0:
            raise ArithmeticError("the conjugate gradient method did not converge")
        product = matvec(direction)
        step_size = rho / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        rho, rho_prev = residual @ (residual / diagonal), rho
        direction = residual / diagonal + rho / rho_prev * direction
    return solution
