"""Generalized Stirling numbers S(c, t): the total weight of all seating arrangements of c customers at t tables."""

from functools import cache
from math import lgamma

import numpy as np

NEWTON_STEPS = 8
# The contour crosses the real axis at the saddle point of an integrand with this many extra poles at either end,
# which keeps it away from both singularities.
CONTOUR_CLEARANCE = 4.0
# The contour bends towards its asymptote over this many standard deviations from the saddle point.
CONTOUR_CURVATURE = 3.0
# Quadrature settings in the contour parameter: node spacing, length covering the peak, and target tail decay.
NODE_STEP = 0.1
PEAK_LENGTH = 2.5
TAIL_DECAY = 25.0


@cache
def log_stirling_table(discount: float, most: int) -> np.ndarray:
    """Tabulate log S(c, t) for all c and t up to ``most`` using the recurrence relation."""
    log_s = np.full((most + 1, most + 1), -np.inf)
    log_s[1, 1] = 0
    for customers in range(1, most):
        tables = np.arange(1, customers + 1)
        log_s[customers + 1, tables] = log_s[customers, tables] + np.log(
            customers - discount * tables
        )
        log_s[customers + 1, tables + 1] = np.logaddexp(
            log_s[customers + 1, tables + 1], log_s[customers, tables]
        )
    return log_s


def log_scaled_stirling(
    discount: float, customers: np.ndarray, tables: np.ndarray
) -> np.ndarray:
    """Compute log(S(c, t) / (c - 1)!) for c in the hundreds or above, in time that does not grow with c.

    With d the discount and w(z) = 1 - (1 - z)**d, that quotient times (t - 1)! is the coefficient of
    z**(c - t) in (w(z) / (d z))**(t - 1) * (1 - z)**(d - 1). Its Cauchy integral is evaluated along a
    hyperbola near the path of steepest descent, where the trapezoidal rule converges geometrically
    (Trefethen and Weideman, SIAM Review 2014). In the code, ``q`` denotes 1 - z.
    """
    power = (tables - 1.0)[..., None]
    degree = (customers - tables)[..., None]
    logit = np.log(
        (degree + CONTOUR_CLEARANCE) / (power * (1 - discount) / 2 + CONTOUR_CLEARANCE)
    )
    for _ in range(NEWTON_STEPS):
        z, q, mean_size = table_sizes(discount, logit)
        mean = power * (mean_size - 1) + CONTOUR_CLEARANCE * z / q
        variance = (
            power * mean_size * (1 + (1 - discount) * z / q - mean_size)
            + CONTOUR_CLEARANCE * z / q**2
        )
        logit = logit - np.log(mean / (degree + CONTOUR_CLEARANCE)) * mean / (
            variance * q
        )

    nodes = np.arange(
        NODE_STEP / 2,
        PEAK_LENGTH + TAIL_DECAY / np.min(customers - discount * tables),
        NODE_STEP,
    )
    scale = CONTOUR_CURVATURE * z / np.sqrt(variance)
    slope = 0.8 * (z - q)
    offset = scale * (1j * np.sinh(nodes) + slope * (np.cosh(nodes) - 1))
    log_z = _log1p(offset / z)
    log_q = _log1p(-offset / q)
    saddle_log_z = -np.log1p(q / z)
    saddle_log_q = -np.log1p(z / q)
    w = -np.expm1(discount * saddle_log_q)
    log_w = _log1p(-(q**discount) / w * np.expm1(discount * log_q))
    # Logarithms at the nodes are relative to the saddle point, so large exponents do not cost precision in the sum.
    integrand = np.exp(
        power * (log_w - log_z) + (discount - 1) * log_q - (degree + 1) * log_z
    )
    integral = (integrand * (np.cosh(nodes) - 1j * slope * np.sinh(nodes))).real.sum(
        axis=-1, keepdims=True
    )
    log_peak = (
        power * np.log(w / (discount * z))
        + (discount - 1) * saddle_log_q
        - (degree + 1) * saddle_log_z
    )
    return (log_peak + np.log(integral * scale * NODE_STEP / np.pi))[
        ..., 0
    ] - np.vectorize(lgamma, [float])(tables)


def table_sizes(
    discount: float, logit: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return z = sigmoid(logit), q = 1 - z, and the mean table size when each customer has weight z."""
    log_z = -np.logaddexp(0, -logit)
    log_q = -np.logaddexp(0, logit)
    mean_size = (
        -discount * np.exp(log_z + (discount - 1) * log_q) / np.expm1(discount * log_q)
    )
    return np.exp(log_z), np.exp(log_q), mean_size


def _log1p(value: np.ndarray) -> np.ndarray:
    """Compute complex log(1 + value). ``np.log1p`` loses precision for small complex inputs."""
    x, y = value.real, value.imag
    return np.log1p(x * (2 + x) + y * y) / 2 + 1j * np.arctan2(y, 1 + x)
