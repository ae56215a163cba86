"""Exact confidence bounds for a binomial proportion."""

import math

import numpy as np


def clopper_pearson_upper_bound(failures: int, trials: int, alpha: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound at confidence level ``1 - alpha``."""
    if failures >= trials:
        return 1.0
    low, high = failures / trials, 1.0
    for _ in range(50):
        rate = (low + high) / 2
        low, high = (
            (rate, high)
            if _binomial_cdf(failures, trials, rate) > alpha
            else (low, rate)
        )
    return high


def _binomial_cdf(failures: int, trials: int, rate: float) -> float:
    """Return ``P(X <= failures)``, assuming ``rate`` exceeds the observed failure rate."""
    pmf = math.exp(
        math.lgamma(trials + 1)
        - math.lgamma(failures + 1)
        - math.lgamma(trials - failures + 1)
        + failures * math.log(rate)
        + (trials - failures) * math.log1p(-rate)
    )
    # Truncate the sum: the remaining terms are negligible at double precision.
    counts = np.arange(failures, max(0, failures - 100 - 12 * math.isqrt(failures)), -1)
    ratios = counts / (trials - counts + 1) * (1 - rate) / rate
    return pmf * (1 + np.cumprod(ratios).sum())
