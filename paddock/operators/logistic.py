"""Logistic regressions fitted side by side: one model for each group of rows, all in the same passes over the rows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.operators.newton import NewtonSearch


@dataclass(frozen=True)
class Fit:
    """Intercept and coefficients that maximise the likelihood; not `unique` if other values reach or approach it too."""
    coefficients: list[float]
    unique: bool


def log_loss(eta: Column, label: Column) -> Column:
    """Minus the logarithm of the probability that a logistic model gives to the label, exact for any `eta`."""
    against = F.when(label == 1, -eta).otherwise(eta)
    return F.greatest(against, F.lit(0.0)) + F.log1p(F.exp(-F.abs(eta)))


def with_linear_predictor(rows: DataFrame, group: str, features: list[str], fits: dict[object, list[float]]) -> DataFrame:
    """`rows` of the groups that have coefficients, with their linear predictor `eta`."""
    scored = _with_arrays(rows, group, {name: [values] for name, values in fits.items()}, ["coefficients"])
    eta = F.get("coefficients", F.lit(0))
    for k, name in enumerate(features, 1):
        eta = eta + F.get("coefficients", F.lit(k)) * F.col(name)
    return scored.withColumn("eta", eta).drop("coefficients")


def fit_logistic(rows: DataFrame, group: str, features: list[str], label: str, steps: int = 60) -> dict[object, Fit]:
    """The unpenalised maximum-likelihood fit of `label` (0 or 1) on `features` for each value of `group`.

    Every step is one pass over `rows` that sums gradients and second derivatives for all groups, so the rows should
    be written or checkpointed.  Spark's driver handles one small matrix for each group.  Rows with a null are left out.
    """
    rows = rows.dropna(subset=[group, label, *features]).select(
        group, F.col(label).cast("double").alias(label), *[F.col(c).cast("double").alias(c) for c in features])
    # Features are brought to mean 0 and deviation 1, which keeps the matrices well conditioned.
    moments = rows.groupBy(group).agg(F.count("*"), *[F.avg(c) for c in features], *[F.stddev_pop(c) for c in features])
    k = len(features)
    scales, searches = {}, {}
    for name, n, *rest in moments.collect():
        scales[name] = np.array(rest[:k]), np.array([s or 1.0 for s in rest[k:]])
        searches[name] = NewtonSearch(k + 1, n)

    def own_scale(name: object) -> list[float]:
        means, deviations = scales[name]
        slopes = searches[name].at[1:] / deviations
        return [float(searches[name].at[0] - slopes @ means), *slopes.tolist()]

    for _ in range(steps):
        left = {name: [own_scale(name), *map(list, scales[name])] for name, search in searches.items() if not search.done}
        if not left:
            break
        for name, *sums in _sums(rows, group, features, label, left).collect():
            searches[name].advance(sums)
    return {name: Fit(own_scale(name), search.unique()) for name, search in searches.items()}


def _sums(rows: DataFrame, group: str, features: list[str], label: str, models: dict[object, list[list[float]]]) -> DataFrame:
    """Loss, gradient and upper triangle of the second derivatives, summed for each group."""
    scored = _with_arrays(rows, group, models, ["coefficients", "means", "deviations"])
    eta = F.get("coefficients", F.lit(0))
    for k, name in enumerate(features, 1):
        eta = eta + F.get("coefficients", F.lit(k)) * F.col(name)
    p = 1.0 / (1.0 + F.exp(-F.col("eta")))
    scaled = [(F.col(c) - F.get("means", F.lit(k))) / F.get("deviations", F.lit(k)) for k, c in enumerate(features)]
    values = scored.withColumn("eta", eta).select(
        group, log_loss(F.col("eta"), F.col(label)).alias("loss"), (F.col(label) - p).alias("left"),
        (p * (1.0 - p)).alias("weight"), F.lit(1.0).alias("x0"), *[v.alias(f"x{k}") for k, v in enumerate(scaled, 1)])
    x = [F.col(f"x{k}") for k in range(len(features) + 1)]
    return values.groupBy(group).agg(
        F.sum("loss"), *[F.sum(F.col("left") * v) for v in x],
        *[F.sum(F.col("weight") * x[a] * x[b]) for a in range(len(x)) for b in range(a, len(x))])


def _with_arrays(rows: DataFrame, group: str, values: dict[object, list[list[float]]], names: list[str]) -> DataFrame:
    """Joins arrays of numbers to the rows of each group; there are as many as models."""
    kind = rows.schema[group].dataType.simpleString()
    table = rows.sparkSession.createDataFrame(
        [(name, *[[float(v) for v in array] for array in arrays]) for name, arrays in values.items()],
        f"{group} {kind}, " + ", ".join(f"{name} array<double>" for name in names))
    return rows.join(F.broadcast(table), group)
