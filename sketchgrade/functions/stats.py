"""Tail probabilities for the agreement tests.

These run on one aggregated row per comparison (a handful of counts), never
on event rows.  Binomial tails are sums of the distribution's own terms,
relative to the largest one; chi-square tails follow from those with two
degrees of freedom fewer.
"""

from __future__ import annotations

import math

import numpy as np

#: Terms further than so many standard deviations from the largest are zero in floating point.
REACH = 40


def binom_upper_tail(k: int, n: int, p: float) -> float | None:
    """P(X >= k) for X ~ Binomial(n, p)."""
    if n <= 0 or p is None:
        return None
    if k <= 0 or p >= 1.0:
        return 1.0 if k <= n else 0.0
    if k > n or p <= 0.0:
        return 0.0
    peak = min(n, int((n + 1) * p))
    reach = int(REACH * math.sqrt(n * p * (1 - p))) + 800
    odds = math.log(p) - math.log1p(-p)
    up = np.arange(peak, min(n, peak + reach), dtype=np.float64)
    down = np.arange(peak, max(0, peak - reach), -1, dtype=np.float64)
    above = np.exp(np.cumsum(np.log((n - up) / (up + 1)) + odds))
    below = np.exp(np.cumsum(np.log(down / (n - down + 1)) - odds))
    total = 1.0 + above.sum() + below.sum()
    if k > peak:
        return float(above[k - peak - 1:].sum() / total)
    return float((1.0 + above.sum() + below[: peak - k].sum()) / total)


def _chance_with_tail(tail: float, k: int, n: int) -> float:
    """The success chance at which k or more successes in n trials have probability ``tail``."""
    low, high = 0.0, 1.0
    while (middle := 0.5 * (low + high)) not in (low, high):
        if binom_upper_tail(k, n, middle) < tail:
            low = middle
        else:
            high = middle
        if high - low < 1e-15:
            break
    return middle


def clopper_pearson(k: int, n: int, level: float = 0.95) -> tuple[float | None, float | None]:
    """Exact two-sided binomial interval for k successes in n trials."""
    if n <= 0:
        return None, None
    outside = (1.0 - level) / 2.0
    lower = 0.0 if k == 0 else _chance_with_tail(outside, k, n)
    upper = 1.0 if k == n else _chance_with_tail(1.0 - outside, k + 1, n)
    return lower, upper


def chi2_sf_1df(x: float) -> float:
    """Upper tail of the chi-square distribution with one degree of freedom."""
    return math.erfc(math.sqrt(max(x, 0.0) / 2.0))


def mcnemar(b: int, c: int) -> tuple[float | None, float | None]:
    """Continuity-corrected McNemar statistic and p-value."""
    if b + c == 0:
        return None, None
    stat = (abs(b - c) - 1.0) ** 2 / (b + c)
    return stat, chi2_sf_1df(stat)


def chi2_sf(x: float, df: int) -> float:
    """Upper tail of the chi-square distribution with ``df`` degrees of freedom."""
    half = max(x, 0.0) / 2.0
    tail, have = (chi2_sf_1df(x), 1) if df % 2 else (math.exp(-half), 2)
    while have < df:
        if half > 0:
            tail += math.exp(have / 2 * math.log(half) - half - math.lgamma(have / 2 + 1))
        have += 2
    return min(1.0, tail)


def bowker(off_diagonal: list[tuple[int, int]]) -> tuple[float | None, int, float | None]:
    """Bowker's symmetry test from (n_ij, n_ji) pairs of a square table.

    Pairs with no counts on either side add no degree of freedom; with
    two classes this is McNemar's test without continuity correction.
    """
    stat, df = 0.0, 0
    for a, b in off_diagonal:
        if a + b > 0:
            stat += (a - b) ** 2 / (a + b)
            df += 1
    if df == 0:
        return None, 0, None
    return stat, df, chi2_sf(stat, df)
