"""Poisson and chi-square distributions, which Spark SQL lacks. Evaluated once per feature or job, never per row."""

import math
from itertools import count

_PRECISION = 1e-16


def poisson_cdf(mean: float) -> list[float]:
    """Return P(X <= k) for k = 0, 1, ... until the tail is below double precision. Use for means below about 700."""
    pmf = math.exp(-mean)
    cdf = [pmf]
    while len(cdf) <= mean or pmf > _PRECISION:
        pmf *= mean / len(cdf)
        cdf.append(cdf[-1] + pmf)
    return cdf


def chi_square_p_value(statistic: float, dof: int) -> float:
    """Return the probability that a chi-square variable with ``dof`` degrees of freedom exceeds the statistic.

    With a = dof / 2, x = statistic / 2 and t(k) = x^k e^-x / k!, the lower tail is t(a) + t(a + 1) + ...
    and the upper tail is t(a - 1) + t(a - 2) + ..., plus erfc(sqrt x) for odd degrees of freedom.
    Summing the tail with decreasing terms takes about sqrt(dof) steps in the worst case.
    """
    if dof <= 0 or statistic <= 0:
        return 1.0
    shape, x = dof / 2, statistic / 2
    term = _poisson_term(shape, x)
    if x < shape:
        lower_tail = 0.0
        for step in count(1):
            lower_tail += term
            term *= x / (shape + step)
            if term <= lower_tail * _PRECISION:
                return 1.0 - lower_tail
    upper_tail = math.erfc(math.sqrt(x)) if dof % 2 else 0.0
    for step in range(dof // 2):
        term *= (shape - step) / x
        upper_tail += term
        if term <= upper_tail * _PRECISION:
            break
    return upper_tail


def _poisson_term(k: float, x: float) -> float:
    """Compute x^k e^-x / k!. For large k, use Stirling's series to avoid catastrophic cancellation of the log terms."""
    if k < 30 or x < k / 2:
        return math.exp(k * math.log(x) - x - math.lgamma(k + 1))
    relative_diff = (x - k) / k
    correction = 1 / (12 * k) - 1 / (360 * k**3) + 1 / (1260 * k**5) - 1 / (1680 * k**7)
    return math.exp(
        k * (math.log1p(relative_diff) - relative_diff) - correction
    ) / math.sqrt(2 * math.pi * k)
