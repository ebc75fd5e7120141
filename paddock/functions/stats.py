"""Exact test statistics as column expressions, evaluated inside the JVM.

Spark has no beta quantile or error function, so these build them from
higher-order functions over small integer ranges: binomial tails from sums of
log-factorial terms, Clopper-Pearson bounds by bisection on the tail, and the
chi-square (one degree of freedom) tail from the series of the regularised
incomplete gamma function.  They are meant for per-group counts (a race's
starters), where the ranges stay small.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def log_factorials(n: Column) -> Column:
    """Array of ln(k!) for k = 0..n (index k + 1), built once per row."""
    return F.aggregate(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))), F.array(F.lit(0.0)),
        lambda acc, i: F.concat(acc, F.array(F.element_at(acc, -1) + F.log(i.cast("double")))))


def binomial_upper_tail(x: Column, n: Column, p: Column, table: Column | None = None) -> Column:
    """P(X >= x) for X ~ Binomial(n, p).

    `table` is `log_factorials(n)`; pass it when evaluating many tails of one n.
    """
    table = table if table is not None else log_factorials(n)

    def lf(m: Column) -> Column:
        return F.element_at(table, (m + 1).cast("int"))

    def term(k: Column) -> Column:
        return F.exp(lf(n) - lf(k) - lf(n - k) + k * F.log(p) + (n - k) * F.log1p(-p))

    tail = F.aggregate(F.sequence(F.least(F.greatest(x, F.lit(0)), n), n), F.lit(0.0),
                       lambda acc, k: acc + term(k))
    return (F.when(x <= 0, F.lit(1.0)).when(x > n, F.lit(0.0))
            .when(p <= 0, F.lit(0.0)).when(p >= 1, F.lit(1.0))
            .otherwise(F.least(tail, F.lit(1.0))))


def _bisect(increasing, iterations: int = 60) -> Column:
    """The root in [0, 1] of an increasing function of a probability column."""
    start = F.struct(F.lit(0.0).alias("lo"), F.lit(1.0).alias("hi"))

    def step(state: Column, _: Column) -> Column:
        mid = (state["lo"] + state["hi"]) / 2.0
        return F.when(increasing(mid) < 0, F.struct(mid.alias("lo"), state["hi"].alias("hi"))) \
                .otherwise(F.struct(state["lo"].alias("lo"), mid.alias("hi")))

    found = F.aggregate(F.sequence(F.lit(1), F.lit(iterations)), start, step)
    return (found["lo"] + found["hi"]) / 2.0


def clopper_pearson(x: Column, n: Column, level: float = 0.95,
                    table: Column | None = None) -> tuple[Column, Column]:
    """Exact two-sided interval for a binomial proportion with x successes in n."""
    table = table if table is not None else log_factorials(n)
    half = (1.0 - level) / 2.0
    lower = F.when(x == 0, F.lit(0.0)).otherwise(
        _bisect(lambda p: binomial_upper_tail(x, n, p, table) - half))
    upper = F.when(x == n, F.lit(1.0)).otherwise(
        _bisect(lambda p: binomial_upper_tail(x + 1, n, p, table) - (1.0 - half)))
    return lower, upper


def chi_square_1_tail(stat: Column, terms: int = 400) -> Column:
    """P(chi-square with one degree of freedom >= stat), i.e. erfc(sqrt(stat / 2)).

    Uses the lower regularised gamma series P(1/2, z) with z = stat / 2; beyond z =
    150 the tail is below 1e-60 and is returned as 0.
    """
    z = stat / 2.0
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))

    def step(state: Column, k: Column) -> Column:
        nxt = state["term"] * z / (k.cast("double") + 0.5)
        return F.struct(nxt.alias("term"), (state["total"] + nxt).alias("total"))

    series = F.aggregate(F.sequence(F.lit(1), F.lit(terms)), start, step)["total"]
    lower = F.exp(-z + 0.5 * F.log(z)) / (math.sqrt(math.pi) / 2.0) * series
    return (F.when(stat <= 0, F.lit(1.0)).when(z > 150, F.lit(0.0))
            .otherwise(F.greatest(F.lit(1.0) - lower, F.lit(0.0))))


def mcnemar_p(fp: Column, fn: Column) -> Column:
    """McNemar test with continuity correction; exactly 1 when the off-diagonals agree."""
    stat = (F.abs(fp - fn) - 1.0) ** 2 / (fp + fn)
    return F.when(fp == fn, F.lit(1.0)).otherwise(chi_square_1_tail(stat))
