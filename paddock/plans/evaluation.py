"""Scoring, prediction and evaluation of the podium model, and the grid baseline.

Every target race is scored in one plan: features for all (race, starter) pairs,
then per-race ranks and confusion counts as windows and aggregates partitioned by
race, and the exact significance tests as column expressions over those counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions import stats
from paddock.operators.aggregates import count_if, ratio, share_of_total
from paddock.operators.partitions import spread, task_count
from paddock.plans.features import FEATURES, asof_features, first_rank_from

# Coefficients of the published podium model (intercept and the five features).
PUBLISHED_COEFFICIENTS = {
    "intercept": -1.680971,
    "med_position": -0.080411,
    "total_points": -0.001978,
    "podium_perc": 4.023587,
    "nr_career_y": 0.103337,
    "nr_grid": -0.101262,
}


def linear_predictor(coefficients: dict[str, float]) -> Column:
    eta = F.lit(float(coefficients["intercept"]))
    for f in FEATURES:
        eta = eta + F.lit(float(coefficients[f])) * F.col(f)
    return eta


def score_podium(features: DataFrame, coefficients: dict[str, float] | None = None) -> DataFrame:
    """Podium probability per (race, starter); a null feature gives a null probability."""
    coefficients = coefficients or PUBLISHED_COEFFICIENTS
    pred = 1.0 / (1.0 + F.exp(-linear_predictor(coefficients)))
    return features.withColumn("pred", pred)


def predict_podium(scored: DataFrame, k: int = 3) -> DataFrame:
    """Mark every starter holding one of the race's k highest distinct probabilities."""
    by_race = Window.partitionBy("raceId")
    ranked = scored.withColumn("p_rank", F.dense_rank().over(by_race.orderBy("pred")).cast("int"))
    ranked = ranked.withColumn("p_max", F.max("p_rank").over(by_race).cast("int"))
    return ranked.withColumn("pred_podium", (F.col("p_rank") > F.col("p_max") - k).cast("int"))


def confusion_metrics(predictions: DataFrame) -> DataFrame:
    """Confusion counts and classification statistics per race (positive class 1)."""
    pred, actual = F.col("pred_podium") == 1, F.col("nr_podium") == 1
    counts = predictions.groupBy("raceId").agg(
        count_if(~pred & ~actual).alias("tn"),
        count_if(~pred & actual).alias("fn"),
        count_if(pred & ~actual).alias("fp"),
        count_if(pred & actual).alias("tp"),
    )
    tn, fn, fp, tp = (F.col(c) for c in ("tn", "fn", "fp", "tp"))
    n = tn + fn + fp + tp
    accuracy = ratio(tp + tn, n)
    pe = ratio((tp + fp) * (tp + fn) + (tn + fn) * (tn + fp), n * n)
    sensitivity = ratio(tp, tp + fn)
    specificity = ratio(tn, tn + fp)
    return counts.select(
        "raceId", "tn", "fn", "fp", "tp",
        accuracy.alias("accuracy"),
        ratio(F.greatest(tp + fn, tn + fp), n).alias("no_info"),
        F.try_divide(accuracy - pe, 1.0 - pe).alias("kappa"),
        sensitivity.alias("sensitivity"),
        specificity.alias("specificity"),
        ratio(tp, tp + fp).alias("ppv"),
        ratio(tn, tn + fn).alias("npv"),
        ratio(tp + fn, n).alias("prevalence"),
        ratio(tp, n).alias("detection_rate"),
        ratio(tp + fp, n).alias("detection_prevalence"),
        ((sensitivity + specificity) / 2.0).alias("balanced_accuracy"),
    )


def confusion_tests(metrics: DataFrame) -> DataFrame:
    """Exact accuracy interval, test against the no-information rate, McNemar test, per race.

    All three are column expressions over the race's four counts (see
    `paddock.functions.stats`), so the tests run inside the JVM next to the counts.
    """
    tn, fn, fp, tp = (F.col(c) for c in ("tn", "fn", "fp", "tp"))
    n, hits, table = F.col("_n"), F.col("_hits"), F.col("_lf")
    counts = metrics.where((tn + fn + fp + tp) > 0).select(
        "raceId", "tn", "fn", "fp", "tp", "no_info",
        (tn + fn + fp + tp).alias("_n"), (tp + tn).alias("_hits"))
    # The race's log-factorial table is built once and shared by every tail below.
    counts = counts.withColumn("_lf", stats.log_factorials(n))
    lower, upper = stats.clopper_pearson(hits, n, table=table)
    return counts.select(
        "raceId",
        lower.alias("acc_lower"),
        upper.alias("acc_upper"),
        stats.binomial_upper_tail(hits, n, F.col("no_info"), table).alias("acc_p_value"),
        stats.mcnemar_p(fp, fn).alias("mcnemar_p"),
    )


# Backtest and baselines ----------------------------------------------------------

def predictions(master: DataFrame, first=None, last=None, coefficients=None, k: int = 3) -> DataFrame:
    """Predicted and actual podiums for every starter of every target race."""
    features = spread(asof_features(master, first, last), task_count(master), "raceId")
    return predict_podium(score_podium(features, coefficients), k)


def backtest_rows(master: DataFrame, first=None, last=None, coefficients=None) -> DataFrame:
    """Accuracy, no-information rate and sensitivity of each target race, in one plan."""
    preds = predictions(master, first, last, coefficients)
    ranks = preds.groupBy("raceId").agg(F.max("nr_id_rank").alias("race_rank"))
    return confusion_metrics(preds).join(ranks, "raceId").select(
        F.col("raceId").alias("test_race"), F.col("race_rank").cast("int"), "accuracy", "no_info",
        F.col("sensitivity").alias("sensi"))


def sensitivity_distribution(backtest: DataFrame) -> DataFrame:
    """Races per sensitivity value and their share of all backtested races."""
    counts = backtest.groupBy("sensi").agg(F.count(F.lit(1)).alias("races"))
    return share_of_total(counts, "races")


def grid_accuracy(master: DataFrame, cutoff=None) -> DataFrame:
    """(raceId, grid_acc) from the cutoff: the share of podium finishers who started in the top three.

    Grid 0 (a pit-lane start) counts as a top-three start, and every podium row counts.
    """
    cutoff = cutoff if cutoff is not None else first_rank_from(master)
    cutoff = cutoff if isinstance(cutoff, Column) else F.lit(cutoff)
    podium = master.where((F.col("race_d_rank") >= cutoff) & (F.col("position") <= 3))
    return podium.groupBy("raceId").agg((count_if(F.col("grid") <= 3) / 3.0).alias("grid_acc"))


def grid_baseline(master: DataFrame, cutoff=None) -> DataFrame:
    """How races spread over the shares of podium finishers who started in the top three."""
    counts = grid_accuracy(master, cutoff).groupBy("grid_acc").agg(F.count(F.lit(1)).alias("races"))
    return share_of_total(counts, "races")


def _race_predictions(master: DataFrame, race_id: int, coefficients=None) -> DataFrame:
    """Predictions for one race, from the careers of its entrants alone; a race has few enough to broadcast."""
    race = master.where(F.col("raceId") == race_id)
    rank = race.agg(F.max("race_d_rank")).scalar()
    careers = master.join(F.broadcast(race.select("driverId").distinct()), "driverId", "left_semi")
    return predictions(careers, rank, rank, coefficients).where(F.col("raceId") == race_id)


def single_race_evaluation(master: DataFrame, race_id: int, coefficients=None) -> DataFrame:
    """Confusion statistics and tests of the fixed model on one held-out race."""
    preds = _race_predictions(master, race_id, coefficients)
    metrics = confusion_metrics(preds)
    return metrics.join(confusion_tests(metrics), "raceId")


def actual_vs_predicted(master: DataFrame, race_id: int, coefficients=None) -> DataFrame:
    """Drivers who reached the podium of one race, then those predicted to, with constructors."""
    preds = _race_predictions(master, race_id, coefficients)
    cols = ["raceId", "driverId", "forename", "surname", "pred", "pred_podium", "nr_podium"]
    tagged = (preds.where(F.col("nr_podium") == 1).select(F.lit("actual").alias("source"), *cols)
              .unionByName(preds.where(F.col("pred_podium") == 1)
                           .select(F.lit("predicted").alias("source"), *cols)))
    constructors = master.where(F.col("raceId") == race_id).select("raceId", "driverId", "c_name")
    return tagged.join(constructors, ["raceId", "driverId"]).select(
        "source", "raceId", "driverId", "forename", "surname", "c_name", "pred",
        "pred_podium", "nr_podium")
