"""A model of whole finishing orders: each place goes to one of the drivers left, the stronger the likelier."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.newton import NewtonSearch
from paddock.plans.evaluation import predict_podium
from paddock.plans.features import FEATURES
from paddock.storage import cut_lineage


def fit_order_model(features: DataFrame, results: DataFrame, steps: int = 40) -> dict[str, float]:
    """Coefficients of the driver's strength that make the finishing orders of the races in `features` likeliest.

    The likelihood is a product over drivers of exp(strength), divided by its sum over those of the same race who did
    not finish ahead of them.  Every Newton step is one pass, with sums over each race from the last place up.
    """
    places = results.groupBy("raceId", "driverId").agg(F.min("positionOrder").alias("place"))
    rows = features.dropna(subset=list(FEATURES)).join(places, ["raceId", "driverId"])
    rows = cut_lineage(rows.select("raceId", "place", *[F.col(f).cast("double").alias(f) for f in FEATURES]).repartition("raceId"))
    k = len(FEATURES)
    n, *scales = rows.agg(F.count("*"), *[F.avg(f) for f in FEATURES], *[F.stddev_pop(f) for f in FEATURES]).first()
    if not n:
        return dict.fromkeys(FEATURES, 0.0)
    means, deviations = scales[:k], [s or 1.0 for s in scales[k:]]
    scaled = rows.select("raceId", "place", *[
        ((F.col(f) - m) / s).alias(f"x{at}") for at, (f, m, s) in enumerate(zip(FEATURES, means, deviations, strict=True))])
    search = NewtonSearch(k, n)
    while not search.done and steps:
        search.advance(list(_order_sums(scaled, search.at).first()))
        steps -= 1
    return dict(zip(FEATURES, (search.at / deviations).tolist(), strict=True))


def _order_sums(rows: DataFrame, at: np.ndarray) -> DataFrame:
    """Loss, gradient and second derivatives of the order model, summed over all races."""
    k = len(at)
    x = [F.col(f"x{a}") for a in range(k)]
    pairs = [(a, b) for a in range(k) for b in range(a, k)]
    strength = sum((F.lit(float(c)) * v for c, v in zip(at, x, strict=True)), F.lit(0.0))
    race = Window.partitionBy("raceId")
    behind = race.orderBy("place").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    e = F.exp("s")
    weighed = rows.withColumn("s", strength).withColumn("s", F.col("s") - F.max("s").over(race)).select(
        "*", F.sum(e).over(behind).alias("e"), *[F.sum(e * x[a]).over(behind).alias(f"e{a}") for a in range(k)],
        *[F.sum(e * x[a] * x[b]).over(behind).alias(f"e{a}_{b}") for a, b in pairs])
    mean = [F.col(f"e{a}") / F.col("e") for a in range(k)]
    return weighed.agg(
        F.sum(F.log("e") - F.col("s")), *[F.sum(x[a] - mean[a]) for a in range(k)],
        *[F.sum(F.col(f"e{a}_{b}") / F.col("e") - mean[a] * mean[b]) for a, b in pairs])


def place_chances(strengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each driver's chances of the first place, and of one of the first three, in a race of these strengths."""
    e = np.exp(strengths - strengths.max())
    others = 1.0 - np.eye(len(e))
    first = e / e.sum()
    left = others @ e  # strength left after each possible winner; summed, not subtracted, to stay exact
    left_two = (others * e) @ others
    with np.errstate(divide="ignore", invalid="ignore"):
        then = np.where(left > 0, first / left, 0.0)
        ahead = np.where((others > 0) & (left_two > 0), then[:, None] * e / left_two, 0.0)
    return first, first + e * (others @ then) + e * ((others @ ahead) * others).sum(axis=1)


def race_order_forecast(features: DataFrame, coefficients: dict[str, float]) -> DataFrame:
    """Chances of a win and of a podium for every starter in `features`, race by race."""
    strength = sum((F.lit(coefficients[f]) * F.col(f) for f in FEATURES), F.lit(0.0))

    @F.pandas_udf("array<struct<win: double, podium: double>>")
    def chances(races: pd.Series) -> pd.Series:
        found = (place_chances(np.asarray(race, float)) for race in races)
        return pd.Series([[{"win": w, "podium": p} for w, p in zip(win, podium, strict=True)] for win, podium in found])

    starters = F.collect_list(F.struct("driverId", "nr_podium", "nr_grid", strength.alias("strength")))
    races = features.dropna(subset=list(FEATURES)).groupBy("raceId").agg(starters.alias("starter"))
    return races.withColumn("chance", chances("starter.strength")).select(
        "raceId", F.inline(F.arrays_zip("starter", "chance"))).select(
        "raceId", "starter.driverId", F.col("chance.win").alias("pred_win"), F.col("chance.podium").alias("pred_podium"),
        "starter.nr_podium", "starter.nr_grid")


def compare_with_grid(forecast: DataFrame) -> DataFrame:
    """Per race: its starters on the podium, how many the forecast's three likeliest include, and how many the front grid."""
    picked = predict_podium(forecast.select("raceId", "nr_podium", "nr_grid", F.col("pred_podium").alias("pred")))
    podium = F.col("nr_podium") == 1
    return picked.groupBy("raceId").agg(
        F.count_if(podium).alias("podiums"), F.count_if(podium & (F.col("pred_podium") == 1)).alias("forecast_hits"),
        F.count_if(podium & (F.col("nr_grid") <= 3)).alias("grid_hits"))
