"""Runnable jobs: each takes a SparkSession and the archive folder and returns a DataFrame.

These are the entry points a scheduler or notebook calls.  They read the raw
archive with its declared schemas and leave the final action to the caller.
Tables that many jobs share (the master table, lap detail, the career table) are
built once per state of the archive as Parquet snapshots under the shared folder
and read from there.  Parameterised dashboard queries take their parameters as
keyword arguments; without them they pick a deterministic example from the data
(for instance the most recent race with lap data), chosen by a bounded top-1
lookup, never by collecting a table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.partitions import partition_by
from paddock.plans import (
    careers,
    cleaning,
    dashboard,
    evaluation,
    features,
    finishing_orders,
    model,
    model_studies,
    quality,
    race_analysis,
    race_events,
    reconciliation,
    reports,
    snapshots,
    standings,
    strength,
)
from paddock.plans import master as master_plans
from paddock.plans.corrections import (
    CORRECTION_SCHEMA,
    KNOWN_CORRECTIONS,
    correct_circuits,
    unmatched_corrections,
)
from paddock.sources.archive import read_archive, read_table
from paddock.storage import (
    code_version,
    cut_lineage,
    input_signature,
    output_path,
    reuse_or_write,
    write_table,
)
from paddock.streaming import live

log = logging.getLogger(__name__)


def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return read_archive(spark, data_dir)


MASTER_INPUTS = ("results", "drivers", "races", "constructors", "circuits", "finish_status",
                 "lap_times", "pit_stops")


def _snapshot_path(spark: SparkSession, data_dir: str, name: str) -> str:
    return output_path(spark, "snapshots", data_dir, input_signature(spark, data_dir, MASTER_INPUTS), name)


def master(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master table, read from a snapshot built once per state of the archive.

    Jobs reference the master table several times (features, scalar thresholds,
    joins back); reading a Parquet snapshot keeps each reference a pruned scan
    instead of a rebuild of the whole star join and feed roll-ups.
    """
    stored = reuse_or_write(
        spark, lambda: master_plans.master_table(_tables(spark, data_dir)), _snapshot_path(spark, data_dir, "master"),
        "race_year", cluster_by=["race_year", "raceId"], sized_by=lambda: read_table(spark, data_dir, "results"))
    return stored.select(*master_plans.MASTER_COLUMNS)


# Cleaning -------------------------------------------------------------------

def clean_results(spark, data_dir):
    return cleaning.clean_results(read_table(spark, data_dir, "results"))


def clean_drivers(spark, data_dir):
    return cleaning.clean_drivers(read_table(spark, data_dir, "drivers"))


def clean_circuits(spark, data_dir):
    return cleaning.clean_circuits(read_table(spark, data_dir, "circuits"))


def circuit_corrections(spark, data_dir, corrections=None):
    """Cleaned circuits with the given (circuitId, field, value) rows applied, by default the known ones."""
    circuits = clean_circuits(spark, data_dir)
    rows = corrections if isinstance(corrections, DataFrame) else spark.createDataFrame(
        KNOWN_CORRECTIONS if corrections is None else corrections, CORRECTION_SCHEMA)
    for row in unmatched_corrections(circuits, rows).toLocalIterator():
        log.warning("no circuit %s: its %s is not corrected", row.circuitId, row.field)
    return correct_circuits(circuits, rows)


def clean_constructors(spark, data_dir):
    return cleaning.clean_constructors(read_table(spark, data_dir, "constructors"))


def clean_pit_stops(spark, data_dir):
    return cleaning.clean_pit_stops(read_table(spark, data_dir, "pit_stops"))


def clean_races(spark, data_dir):
    return cleaning.clean_races(read_table(spark, data_dir, "races"))


def clean_lap_times(spark, data_dir):
    return cleaning.clean_lap_times(read_table(spark, data_dir, "lap_times"))


# Master table ---------------------------------------------------------------

def results_star_join(spark, data_dir):
    t = _tables(spark, data_dir)
    return master_plans.results_star_join(
        t["results"], t["drivers"], t["races"], t["constructors"], t["circuits"], t["finish_status"])


def fastest_laps(spark, data_dir):
    return master_plans.fastest_laps(read_table(spark, data_dir, "lap_times"))


def pit_stop_summary(spark, data_dir):
    return master_plans.pit_stop_summary(read_table(spark, data_dir, "pit_stops"))


# Reports --------------------------------------------------------------------

def _most_entered_drivers(spark, data_dir, n: int):
    """The n drivers with the most results rows (ties by id): a bounded top-n lookup."""
    results = read_table(spark, data_dir, "results")
    drivers = read_table(spark, data_dir, "drivers")
    top = (results.groupBy("driverId").count()
           .orderBy(F.desc("count"), "driverId").limit(n)
           .join(drivers, "driverId").orderBy(F.desc("count"), "driverId")
           .select("driverId", "forename", "surname").collect())
    return top


def career_totals(spark, data_dir, forenames=None, surnames=None):
    if forenames is None or surnames is None:
        top = _most_entered_drivers(spark, data_dir, 2)
        forenames = [r.forename for r in top]
        surnames = [r.surname for r in top]
    return reports.career_totals(read_table(spark, data_dir, "results"),
                                 read_table(spark, data_dir, "drivers"), forenames, surnames)


def championship_standings(spark, data_dir):
    return standings.championship_standings(read_table(spark, data_dir, "results"), read_table(spark, data_dir, "races"))


def driver_constructors(spark, data_dir, driver_ids=None):
    if driver_ids is None:
        driver_ids = [r.driverId for r in _most_entered_drivers(spark, data_dir, 2)]
    return reports.driver_constructors(read_table(spark, data_dir, "results"),
                                       read_table(spark, data_dir, "drivers"),
                                       read_table(spark, data_dir, "constructors"), driver_ids)


def data_coverage(spark, data_dir):
    return reports.data_coverage(read_table(spark, data_dir, "lap_times"),
                                 read_table(spark, data_dir, "pit_stops"),
                                 read_table(spark, data_dir, "races"))


def most_wins(spark, data_dir, k: int = 5):
    return reports.most_wins(master(spark, data_dir), k)


def constructor_decade_podiums(spark, data_dir, k: int = 3, exclude: str | None = "Cooper-Climax"):
    return reports.constructor_decade_podiums(master(spark, data_dir), k, exclude)


def median_race_time(spark, data_dir, k: int = 3):
    return reports.median_race_time(master(spark, data_dir), k)


def approx_median_race_time(spark, data_dir, k: int = 3):
    return reports.approx_median_race_time(master(spark, data_dir), k)


def circuit_race_counts(spark, data_dir):
    return reports.circuit_race_counts(master(spark, data_dir))


def regional_race_counts(spark, data_dir):
    return reports.regional_race_counts(reports.circuit_race_counts(master(spark, data_dir)),
                                        read_table(spark, data_dir, "european_countries"))


def age_by_decade(spark, data_dir):
    return reports.age_by_decade(master(spark, data_dir))


def approx_age_quartiles_by_decade(spark, data_dir):
    return reports.approx_age_quartiles_by_decade(master(spark, data_dir))


def drivers_by_decade(spark, data_dir):
    return reports.drivers_by_decade(master(spark, data_dir))


def approx_drivers_by_decade(spark, data_dir):
    return reports.approx_drivers_by_decade(master(spark, data_dir))


# Dashboard -------------------------------------------------------------------


def lap_detail(spark, data_dir):
    """The lap detail table, read from a snapshot built once per state of the archive."""
    def feed():
        return read_table(spark, data_dir, "lap_times")

    def build():
        # Both sides are shuffled once, as the join needs them, and its wide rows are written where they are.
        keys = ["raceId", "driverId"]
        laps = partition_by(feed(), *keys)
        results = partition_by(master(spark, data_dir), *keys, sized_by=feed())
        detail = dashboard.lap_detail(cleaning.clean_lap_times(laps), results)
        return detail.sortWithinPartitions("race_date", "raceId")  # filters on a race skip pages of each file

    return reuse_or_write(spark, build, _snapshot_path(spark, data_dir, "lap_detail"))


def career_table(spark, data_dir):
    """The career table, read from a snapshot built once per state of the archive."""
    return reuse_or_write(spark, lambda: dashboard.career_table(master(spark, data_dir)),
                          _snapshot_path(spark, data_dir, "career"))


def example_race(spark, data_dir):
    """A deterministic example race for parameterised views: the latest-dated race with
    lap data (smallest raceId on ties) and its first two drivers by finishing position.

    Returns (raceId, race_location, race_date, d1, d2) from two bounded top-n lookups.
    """
    laps = lap_detail(spark, data_dir)
    race = (laps.where(F.col("race_date").isNotNull())
            .orderBy(F.desc("race_date"), "raceId").limit(1)
            .select("raceId", "race_location", "race_date").first())
    drivers = (laps.where(F.col("raceId") == race.raceId).groupBy("driverId")
               .agg(F.min("f_position").alias("fp"))
               .orderBy(F.asc_nulls_last("fp"), "driverId").limit(2).collect())
    return race.raceId, race.race_location, race.race_date, drivers[0].driverId, drivers[1].driverId


def example_drivers(spark, data_dir, n: int = 2):
    """The n driver labels with the most career rows (ties by label): a bounded lookup."""
    career = career_table(spark, data_dir)
    rows = (career.groupBy("drv_name").count().orderBy(F.desc("count"), "drv_name")
            .limit(n).collect())
    return [r.drv_name for r in rows]


def race_locations(spark, data_dir):
    return dashboard.race_locations(lap_detail(spark, data_dir))


def race_dates(spark, data_dir, location=None):
    if location is None:
        location = example_race(spark, data_dir)[1]
    return dashboard.race_dates(lap_detail(spark, data_dir), location)


def race_entrants(spark, data_dir, location=None, date=None):
    if location is None or date is None:
        _, location, date, _, _ = example_race(spark, data_dir)
    return dashboard.race_entrants(lap_detail(spark, data_dir), location, date)


def race_entrants_all(spark, data_dir):
    return dashboard.race_entrants_all(lap_detail(spark, data_dir))


def dimension_values(spark, data_dir, dim: str = "drv_name"):
    return dashboard.dimension_values(career_table(spark, data_dir), dim)


def race_laps(spark, data_dir, location=None, date=None):
    if location is None or date is None:
        _, location, date, _, _ = example_race(spark, data_dir)
    return dashboard.race_laps(lap_detail(spark, data_dir), location, date)


def _race_and_pair(spark, data_dir, race_id, d1, d2):
    if race_id is None or d1 is None or d2 is None:
        race_id, _, _, d1, d2 = example_race(spark, data_dir)
    return race_id, d1, d2


def lap_time_series(spark, data_dir, race_id=None, d1=None, d2=None):
    race_id, d1, d2 = _race_and_pair(spark, data_dir, race_id, d1, d2)
    return dashboard.lap_time_series(lap_detail(spark, data_dir), race_id, d1, d2)


def head_to_head(spark, data_dir, race_id=None, d1=None, d2=None):
    race_id, d1, d2 = _race_and_pair(spark, data_dir, race_id, d1, d2)
    return dashboard.head_to_head(lap_detail(spark, data_dir), race_id, d1, d2)


def cumulative_gap(spark, data_dir, race_id=None, d1=None, d2=None):
    race_id, d1, d2 = _race_and_pair(spark, data_dir, race_id, d1, d2)
    return dashboard.cumulative_gap(lap_detail(spark, data_dir), race_id, d1, d2)


def career_metrics(spark, data_dir, drivers=None):
    drivers = drivers if drivers is not None else example_drivers(spark, data_dir)
    return dashboard.career_metrics(career_table(spark, data_dir), drivers)


def constructor_mix(spark, data_dir, drivers=None, threshold: float = 0.2):
    drivers = drivers if drivers is not None else example_drivers(spark, data_dir)
    return dashboard.constructor_mix(career_table(spark, data_dir), drivers, threshold)


def constructor_label_order(spark, data_dir, threshold: float = 0.2):
    return dashboard.constructor_label_order(career_table(spark, data_dir), threshold)


def podium_coordinates(spark, data_dir, dim: str = "drv_name", value=None):
    if value is None:
        value = example_drivers(spark, data_dir, 1)[0]
    return dashboard.podium_coordinates(career_table(spark, data_dir), dim, value)


def podium_locations(spark, data_dir, dim: str = "drv_name", value=None):
    if value is None:
        value = example_drivers(spark, data_dir, 1)[0]
    return dashboard.podium_locations(career_table(spark, data_dir), dim, value)


def podium_counts_all_values(spark, data_dir):
    return dashboard.podium_counts_all_values(career_table(spark, data_dir))


def cumulative_leaderboard(spark, data_dir, dim: str = "nationality", k: int = 10):
    return dashboard.cumulative_leaderboard(career_table(spark, data_dir), dim, k)


def cumulative_leaderboard_all_dims(spark, data_dir, k: int = 10):
    return dashboard.cumulative_leaderboard_all_dims(career_table(spark, data_dir), k)


# Features, model and evaluation --------------------------------------------------

def training_features(spark, data_dir, cutoff=None):
    return features.training_features(master(spark, data_dir), cutoff)


def training_features_aligned(spark, data_dir, cutoff=None):
    return features.training_features_aligned(master(spark, data_dir), cutoff)


def asof_features(spark, data_dir, first=None, last=None):
    return features.asof_features(master(spark, data_dir), first, last)


def score_podium(spark, data_dir, first=None, last=None, coefficients=None):
    scored = evaluation.score_podium(features.asof_features(master(spark, data_dir), first, last),
                                     coefficients)
    return scored.select("raceId", "driverId", "nr_id_rank", "pred")


def predict_podium(spark, data_dir, first=None, last=None, coefficients=None, k: int = 3):
    preds = evaluation.predictions(master(spark, data_dir), first, last, coefficients, k)
    return preds.select("raceId", "driverId", "pred", "p_rank", "p_max", "pred_podium", "nr_podium")


def confusion_metrics(spark, data_dir, first=None, last=None, coefficients=None):
    return evaluation.confusion_metrics(
        evaluation.predictions(master(spark, data_dir), first, last, coefficients))


def confusion_tests(spark, data_dir, first=None, last=None, coefficients=None):
    return evaluation.confusion_tests(confusion_metrics(spark, data_dir, first, last, coefficients))


def backtest(spark, data_dir, first=None, last=None, coefficients=None, out=None):
    """Backtest every target race and write the per-race rows as a table."""
    rows = evaluation.backtest_rows(master(spark, data_dir), first, last, coefficients)
    return write_table(rows, out or output_path(spark, "backtest", data_dir))


def sensitivity_distribution(spark, data_dir):
    return evaluation.sensitivity_distribution(backtest(spark, data_dir))


def grid_baseline(spark, data_dir, cutoff=None):
    return evaluation.grid_baseline(master(spark, data_dir), cutoff)


def example_target_race(spark, data_dir):
    """The latest target race with a scored starter (smallest raceId on ties): a top-1 lookup."""
    scored = features.asof_features(master(spark, data_dir))
    return scored.orderBy(F.desc("nr_id_rank"), "raceId").limit(1).first().raceId


def single_race_evaluation(spark, data_dir, race_id=None, coefficients=None):
    race_id = race_id if race_id is not None else example_target_race(spark, data_dir)
    return evaluation.single_race_evaluation(master(spark, data_dir), race_id, coefficients)


def actual_vs_predicted(spark, data_dir, race_id=None, coefficients=None):
    race_id = race_id if race_id is not None else example_target_race(spark, data_dir)
    return evaluation.actual_vs_predicted(master(spark, data_dir), race_id, coefficients)


def _fitted(spark, data_dir, cutoff=None, out=None):
    """Fit the podium model on the training features and save it for scoring jobs."""
    train = cut_lineage(features.training_features(master(spark, data_dir), cutoff))
    fitted = model.fit_podium_model(train)
    fitted.write().overwrite().save(out or output_path(spark, "podium_model", data_dir))
    return fitted, train


def fit_podium_model(spark, data_dir, cutoff=None):
    fitted, _ = _fitted(spark, data_dir, cutoff)
    return model.estimates(spark, fitted)


def coefficient_table(spark, data_dir, cutoff=None):
    fitted, _ = _fitted(spark, data_dir, cutoff)
    return model.coefficient_table(spark, fitted)


def fit_statistics(spark, data_dir, cutoff=None):
    fitted, _ = _fitted(spark, data_dir, cutoff)
    return model.fit_statistics(spark, fitted)


def variance_inflation(spark, data_dir, cutoff=None):
    fitted, train = _fitted(spark, data_dir, cutoff)
    return model.variance_inflation(spark, fitted, train)


def feature_by_label(spark, data_dir, cutoff=None):
    return model.feature_by_label(features.training_features(master(spark, data_dir), cutoff))


def podium_model_evaluation(spark, data_dir, cutoff=None, first=None, last=None):
    """Train, fit and save the model, backtest it, and compare with the grid baseline.

    Writes the per-race backtest and the comparison as tables and returns the latter.
    """
    m = master(spark, data_dir)
    train = cut_lineage(features.training_features(m, cutoff))
    fitted = model.fit_podium_model(train)
    fitted.write().overwrite().save(output_path(spark, "podium_model_evaluation", data_dir, "model"))
    rows = evaluation.backtest_rows(m, first, last, model.coefficients(fitted))
    backtested = write_table(rows, output_path(spark, "podium_model_evaluation", data_dir, "backtest"))
    by_model = evaluation.sensitivity_distribution(backtested).select(
        F.lit("model").alias("method"), "sensi", "races", "share")
    by_grid = evaluation.grid_baseline(m, cutoff).select(
        F.lit("grid").alias("method"), F.col("grid_acc").alias("sensi"), "races", "share")
    return write_table(by_model.unionByName(by_grid),
                       output_path(spark, "podium_model_evaluation", data_dir, "comparison"))


def next_race_forecast(spark, data_dir, coefficients=None):
    """Podium probability of every active driver in their next race, which has no results yet."""
    return evaluation.score_podium(features.next_race_features(master(spark, data_dir)), coefficients)


def driver_and_car_strength(spark, data_dir):
    return strength.driver_and_car_strength(read_table(spark, data_dir, "results"))


def grid_complement_study(spark, data_dir, cutoff=None, first=None, last=None):
    m = master(spark, data_dir)
    return model_studies.grid_complement_study(
        features.training_features_aligned(m, cutoff), features.asof_features(m, first, last),
        read_table(spark, data_dir, "results"), read_table(spark, data_dir, "races"))


def seasonal_retraining(spark, data_dir, out=None):
    """Refit the podium model before every season; the written table serves as the models for scoring."""
    studied = model_studies.seasonal_retraining(features.asof_features(master(spark, data_dir), first=1),
                                                read_table(spark, data_dir, "races"))
    return write_table(studied, out or output_path(spark, "seasonal_retraining", data_dir))


def backtest_error_ranges(spark, data_dir):
    m = master(spark, data_dir)
    by_model = evaluation.backtest_rows(m).select(F.col("test_race").alias("raceId"), "sensi")
    return model_studies.backtest_error_ranges(by_model, evaluation.grid_accuracy(m))


def race_order_forecast(spark, data_dir, cutoff=None, first=None, last=None, out=None):
    """Chances of every later starter by a model of whole finishing orders.

    Writes the fitted coefficients, the forecast, and how its podium picks compare with the grid's in each race.
    """
    out = out or output_path(spark, "race_order_forecast", data_dir)
    m = master(spark, data_dir)
    fitted = finishing_orders.fit_order_model(features.training_features_aligned(m, cutoff),
                                              read_table(spark, data_dir, "results"))
    write_table(spark.createDataFrame(list(fitted.items()), "feature string, coefficient double"), f"{out}/coefficients")
    forecast = write_table(finishing_orders.race_order_forecast(features.asof_features(m, first, last), fitted),
                           f"{out}/forecast")
    write_table(finishing_orders.compare_with_grid(forecast), f"{out}/comparison")
    return forecast.drop("nr_grid")


# Streaming -------------------------------------------------------------------------

def _stream_out(spark, job: str, data_dir: str, *parts: str) -> str:
    """A stream's state folder; keyed by the code version, so a new release starts clean."""
    return output_path(spark, job, data_dir, code_version(), *parts)


def lap_feed_upsert(spark, data_dir, out=None):
    return live.lap_feed_upsert(spark, data_dir, out or _stream_out(spark, "lap_feed_upsert", data_dir))


def live_fastest_lap_stream(spark, data_dir, out=None):
    return live.live_fastest_lap_stream(
        spark, data_dir, out or _stream_out(spark, "live_fastest_lap_stream", data_dir))


def live_pit_summary_stream(spark, data_dir, out=None):
    return live.live_pit_summary_stream(
        spark, data_dir, out or _stream_out(spark, "live_pit_summary_stream", data_dir))


def live_head_to_head_stream(spark, data_dir, race_id=None, d1=None, d2=None, out=None):
    race_id, d1, d2 = _race_and_pair(spark, data_dir, race_id, d1, d2)
    out = out or _stream_out(spark, "live_head_to_head_stream", data_dir, f"{race_id}-{d1}-{d2}")
    return live.live_head_to_head_stream(spark, data_dir, out, race_id, d1, d2)


# Ingest, quality and snapshots -----------------------------------------------------

def raw_ingest_validate(spark, data_dir, out=None):
    return quality.raw_ingest_validate(spark, data_dir, out or output_path(spark, "raw_ingest", data_dir))


def raw_table_profile(spark, data_dir):
    return quality.raw_table_profile(spark, data_dir)


def raw_validation_report(spark, data_dir):
    return quality.raw_validation_report(_tables(spark, data_dir))


def late_lap_arrivals(spark, data_dir):
    return quality.late_lap_arrivals(read_table(spark, data_dir, "lap_times"),
                                     read_table(spark, data_dir, "races"))


def master_table_build(spark, data_dir, out=None):
    return snapshots.master_table_build(
        spark, _tables(spark, data_dir), out or output_path(spark, "master_table", data_dir))


def dashboard_tables_build(spark, data_dir, out=None):
    return snapshots.dashboard_tables_build(
        spark, _tables(spark, data_dir), out or output_path(spark, "dashboard_tables", data_dir))


# Race analysis ----------------------------------------------------------------------

def position_changes(spark, data_dir):
    return race_analysis.position_changes(read_table(spark, data_dir, "lap_times"),
                                          read_table(spark, data_dir, "results"))


def pit_stop_effect(spark, data_dir):
    return race_analysis.pit_stop_effect(read_table(spark, data_dir, "lap_times"),
                                         read_table(spark, data_dir, "pit_stops"))


def lap_running_totals(spark, data_dir):
    return race_analysis.lap_running_totals(read_table(spark, data_dir, "lap_times"))


def results_timing_reconciliation(spark, data_dir):
    return reconciliation.results_timing_reconciliation(
        read_table(spark, data_dir, "results"), read_table(spark, data_dir, "lap_times"))


def race_passes(spark, data_dir):
    return race_events.race_passes(read_table(spark, data_dir, "lap_times"), read_table(spark, data_dir, "pit_stops"))


def close_battles(spark, data_dir, max_gap: int = 1000, min_laps: int = 3):
    return race_events.close_battles(read_table(spark, data_dir, "lap_times"), max_gap, min_laps)


def pace_phases(spark, data_dir, penalty: int = 20_000):
    return race_events.pace_phases(read_table(spark, data_dir, "lap_times"), penalty)


def pit_lane_traffic(spark, data_dir):
    return race_events.pit_lane_traffic(read_table(spark, data_dir, "pit_stops"))


def retirement_curves(spark, data_dir):
    return careers.retirement_curves(read_table(spark, data_dir, "results"), read_table(spark, data_dir, "races"))


def teammate_chains(spark, data_dir, start=None):
    return careers.teammate_chains(read_table(spark, data_dir, "results"), start)
