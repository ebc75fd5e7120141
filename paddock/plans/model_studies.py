"""Studies of the podium model: what to add to the grid position, refits before every season, and error ranges."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.logistic import fit_logistic, log_loss, with_linear_predictor
from paddock.operators.partitions import spread, task_count
from paddock.plans.evaluation import PUBLISHED_COEFFICIENTS, linear_predictor
from paddock.plans.features import FEATURES
from paddock.storage import cut_lineage

#: Variables whose value beside the grid position is measured.
CANDIDATES = ("med_position", "total_points", "total_podium", "podium_perc", "nr_career_y", "c_podium_perc")


def constructor_podium_share(results: DataFrame, races: DataFrame) -> DataFrame:
    """(raceId, driverId, c_podium_perc): the podium share of the driver's constructor before the date of the race.

    A driver with several constructors in a race gets the largest share, and a constructor without earlier entries 0.
    The running sums go over one row for each constructor and date, however many entries a constructor has.
    """
    tasks = task_count(results)
    calendar = races.select("raceId", F.col("date").alias("race_date"))
    dated = spread(results, tasks, "raceId").join(spread(calendar, tasks, "raceId"), "raceId")
    dates = dated.groupBy("constructorId", "race_date").agg(
        F.count("*").alias("entries"), F.count_if(F.col("positionOrder").between(1, 3)).alias("podiums"))
    before = Window.partitionBy("constructorId").orderBy("race_date").rowsBetween(Window.unboundedPreceding, -1)
    share = F.coalesce(F.sum("podiums").over(before) / F.sum("entries").over(before), F.lit(0.0))
    shares = dates.select("constructorId", "race_date", share.alias("share"))
    by_date = ["constructorId", "race_date"]
    entries = spread(dated, tasks, *by_date).join(spread(shares, tasks, *by_date), by_date)
    return spread(entries, tasks, "raceId", "driverId").groupBy("raceId", "driverId").agg(
        F.max("share").alias("c_podium_perc"))


def grid_complement_study(train: DataFrame, test: DataFrame, results: DataFrame, races: DataFrame) -> DataFrame:
    """Mean log loss of a podium model on the grid position and one more variable, for each candidate and for none.

    All models are fitted on `train` in the same passes; `test` rows have no part in them.
    """
    shares = constructor_podium_share(results, races)
    tasks = task_count(results)
    rows = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("candidate")) for c in CANDIDATES],
                   F.struct(F.lit("none").alias("feature"), F.lit(0.0).alias("candidate")))

    def by_candidate(features: DataFrame) -> DataFrame:
        with_share = spread(features, tasks, "raceId", "driverId").join(
            shares, ["raceId", "driverId"], "left").fillna(0.0, ["c_podium_perc"])
        return cut_lineage(with_share.select("nr_podium", "nr_grid", *CANDIDATES)).select(
            "nr_podium", "nr_grid", F.inline(rows))

    train, test = by_candidate(train), by_candidate(test)
    alone = F.col("feature") == "none"
    fits = fit_logistic(train.where(~alone), "feature", ["nr_grid", "candidate"], "nr_podium")
    models = {name: fit.coefficients for name, fit in fits.items()}
    for name, fit in fit_logistic(train.where(alone), "feature", ["nr_grid"], "nr_podium").items():
        models[name] = [*fit.coefficients, 0.0]

    found = train.sparkSession.createDataFrame([(name,) for name in (*CANDIDATES, "none")], "feature string")
    for rows, name in ((train, "train_loss"), (test, "test_loss")):
        scored = with_linear_predictor(rows, "feature", ["nr_grid", "candidate"], models)
        loss = F.avg(log_loss(F.col("eta"), F.col("nr_podium"))).alias(name)
        found = found.join(scored.groupBy("feature").agg(loss), "feature", "left")
    return found


def seasonal_retraining(features: DataFrame, races: DataFrame, first_season: int = 1998) -> DataFrame:
    """The podium model fitted before each season on all earlier ones, with its loss and the published model's.

    `features` are point-in-time features of all races.  A row is part of the models of all later seasons, and all
    models are fitted in the same passes.  Where the earlier seasons allow no single best fit, the model is null.
    """
    seasons = races.select("raceId", F.col("year").alias("season"))
    rows = cut_lineage(features.join(seasons, "raceId").select("season", "nr_podium", *FEATURES))
    sizes = {row.season: row.n for row in rows.groupBy("season").agg(F.count("*").alias("n")).collect()}
    targets = sorted(season for season in sizes if season >= first_season)
    later = F.filter(F.array(*[F.lit(s) for s in targets]).cast("array<int>"), lambda s: s > F.col("season"))
    fits = fit_logistic(rows.select(F.explode(later).alias("target"), "nr_podium", *FEATURES), "target", list(FEATURES),
                        "nr_podium") if targets else {}
    models = {season: fit.coefficients for season, fit in fits.items() if fit.unique}

    names = ("intercept", *FEATURES)
    schema = "season int, train_rows bigint, test_rows bigint, " + ", ".join(f"{name} double" for name in names)
    counts = [(season, sum(n for earlier, n in sizes.items() if earlier < season), sizes[season],
               *models.get(season, [None] * len(names))) for season in targets]
    table = rows.sparkSession.createDataFrame(counts, schema)
    label = F.col("nr_podium")
    old = rows.groupBy("season").agg(F.avg(log_loss(linear_predictor(PUBLISHED_COEFFICIENTS), label)).alias("old_loss"))
    new = with_linear_predictor(rows, "season", list(FEATURES), models).groupBy("season").agg(
        F.avg(log_loss(F.col("eta"), label)).alias("new_loss"))
    return table.join(new, "season", "left").join(old, "season").select(*table.columns, "new_loss", "old_loss")


def backtest_error_ranges(by_model: DataFrame, by_grid: DataFrame, draws: int = 20_000) -> DataFrame:
    """Mean sensitivity of model and grid over the races that have both, and their difference, with 95 per cent ranges.

    `by_model` holds (raceId, sensi) and `by_grid` (raceId, grid_acc).  The ranges come from resampled sets of races.
    Both measures are shares of a race's few podium places, so Spark reduces the races to a small table of
    pairs with their counts.  A resample draws these counts anew, which is the same as drawing the races, at a cost
    that does not depend on their number.  The draws are the same in every run.
    """
    pairs = by_model.where(F.col("sensi").isNotNull()).join(by_grid.where(F.col("grid_acc").isNotNull()), "raceId")
    cells = sorted(tuple(row) for row in pairs.groupBy("sensi", "grid_acc").count().collect())
    races = sum(n for _, _, n in cells)
    rows = []
    if races:
        counts = np.array([n for _, _, n in cells])
        drawn = np.random.default_rng(7).multinomial(races, counts / races, size=draws)
    for measure, of_cell in (("model", lambda m, g: m), ("grid", lambda m, g: g), ("difference", lambda m, g: m - g)):
        if not races:
            rows.append((measure, 0, None, None, None))
            continue
        values = [of_cell(m, g) for m, g, _ in cells]
        whole = math.fsum(v * n for v, (_, _, n) in zip(values, cells, strict=True)) / races
        lower, upper = np.quantile(drawn @ np.array(values) / races, [0.025, 0.975])
        rows.append((measure, races, whole, float(lower), float(upper)))
    return by_model.sparkSession.createDataFrame(
        rows, "measure string, races bigint, value double, lower double, upper double")
