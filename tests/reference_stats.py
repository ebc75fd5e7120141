"""Plain-Python statistics used as an independent reference for the column expressions."""

import math


def binom_pmf(k, n, p):
    if p <= 0.0:
        return 1.0 if k == 0 else 0.0
    if p >= 1.0:
        return 1.0 if k == n else 0.0
    return math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
                    + k * math.log(p) + (n - k) * math.log1p(-p))


def binom_upper_tail(x, n, p):
    return min(1.0, sum(binom_pmf(k, n, p) for k in range(max(x, 0), n + 1)))


def _bisect(f):
    lo, hi = 0.0, 1.0
    for _ in range(200):
        mid = (lo + hi) / 2.0
        if f(mid) < 0.0:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2.0


def clopper_pearson(x, n, level=0.95):
    alpha = 1.0 - level
    lower = 0.0 if x == 0 else _bisect(lambda p: binom_upper_tail(x, n, p) - alpha / 2.0)
    upper = 1.0 if x == n else _bisect(lambda p: alpha / 2.0 - (1.0 - binom_upper_tail(x + 1, n, p)))
    return lower, upper


def mcnemar_p(fp, fn):
    if fp == fn:
        return 1.0
    stat = (abs(fp - fn) - 1.0) ** 2 / (fp + fn)
    return math.erfc(math.sqrt(stat / 2.0))
