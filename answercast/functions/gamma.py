"""The log-gamma function and its first two derivatives, which Spark SQL does not provide.

Each function shifts its positive argument upward using the gamma recurrence relation, then
applies Stirling's series, which is accurate to about 1e-13 in the shifted range.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_SHIFT = 10
# The Bernoulli numbers B2, B4, ..., B10, keyed by index.
_BERNOULLI = {2: 1 / 6, 4: -1 / 30, 6: 1 / 42, 8: -1 / 30, 10: 5 / 66}


def log_gamma(x: Column) -> Column:
    """Compute the natural logarithm of the gamma function at `x`."""
    z = x + _SHIFT
    series = z * _inverse_square_series(
        z, [b / (k * (k - 1)) for k, b in _BERNOULLI.items()]
    )
    stirling = (z - 0.5) * F.ln(z) - z + 0.5 * math.log(2 * math.pi) + series
    return stirling - F.ln(math.prod(x + step for step in range(_SHIFT)))


def digamma(x: Column) -> Column:
    """Compute the first derivative of the log-gamma function at `x`."""
    z = x + _SHIFT
    series = _inverse_square_series(z, [b / k for k, b in _BERNOULLI.items()])
    return F.ln(z) - 0.5 / z - series - sum(1 / (x + step) for step in range(_SHIFT))


def trigamma(x: Column) -> Column:
    """Compute the second derivative of the log-gamma function at `x`."""
    z = x + _SHIFT
    series = _inverse_square_series(z, list(_BERNOULLI.values()))
    return (1 + 0.5 / z + series) / z + sum(
        F.pow(x + step, -2) for step in range(_SHIFT)
    )


def _inverse_square_series(z: Column, coefficients: Sequence[float]) -> Column:
    """Evaluate c1 / z^2 + c2 / z^4 + ... using Horner's method."""
    z_squared, total = z * z, F.lit(0.0)
    for coefficient in reversed(coefficients):
        total = (total + coefficient) / z_squared
    return total
