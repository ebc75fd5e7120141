"""Tasks get a bounded number of rows of the lap feed, however large it is."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from paddock import jobs, storage
from paddock.operators import partitions
from paddock.plans.evaluation import backtest_rows
from paddock.plans.features import asof_features, training_features
from paddock.plans.master import fastest_laps
from paddock.plans.model_studies import constructor_podium_share
from paddock.plans.race_analysis import lap_running_totals, pit_stop_effect, position_changes
from paddock.plans.race_events import close_battles, pace_phases, race_passes
from paddock.plans.reconciliation import results_timing_reconciliation
from paddock.sources.schemas import RAW_SCHEMAS
from paddock.storage import reuse_or_write
from paddock.streaming.feeds import read_current, write_batch
from paddock.streaming.live import LAP_KEYS


@pytest.fixture
def laps(spark, monkeypatch):
    """60 laps of two drivers in 10 races, where a partition may have 3."""
    monkeypatch.setattr(partitions, "ROWS", 3)
    return spark.createDataFrame(
        [(race, driver, lap, driver, "", 90_000 + driver, dt.datetime(2015, 5, 1))
         for race in range(10) for driver in (1, 2) for lap in (1, 2, 3)], RAW_SCHEMAS["lap_times"])


@pytest.mark.parametrize("plan", [
    lambda laps, stops, results: fastest_laps(laps),
    lambda laps, stops, results: lap_running_totals(laps),
    lambda laps, stops, results: close_battles(laps),
    lambda laps, stops, results: pace_phases(laps),
], ids=["fastest_laps", "lap_running_totals", "close_battles", "pace_phases"])
def test_partitions_grow_in_number_with_the_feed(spark, laps, plan):
    stops, results = (spark.createDataFrame([], RAW_SCHEMAS[name]) for name in ("pit_stops", "results"))
    assert plan(laps, stops, results).rdd.getNumPartitions() == 20


@pytest.mark.parametrize("plan", [
    lambda laps, stops, results: results_timing_reconciliation(results, laps),
    lambda laps, stops, results: pit_stop_effect(laps, stops),
    lambda laps, stops, results: position_changes(laps, results),
    lambda laps, stops, results: race_passes(laps, stops),
], ids=["results_timing_reconciliation", "pit_stop_effect", "position_changes", "race_passes"])
def test_laps_meet_other_tables_in_as_many_partitions(spark, laps, plan):
    stops, results = (spark.createDataFrame([], RAW_SCHEMAS[name]) for name in ("pit_stops", "results"))
    shown = plan(laps, stops, results)._jdf.queryExecution().executedPlan().toString()
    assert ", 20), REPARTITION_BY_NUM" in shown


def test_a_snapshot_has_more_files_the_more_rows_it_has(spark, laps, scratch_dir):
    path = f"{scratch_dir}/laps"
    stored = reuse_or_write(spark, lambda: laps, path, cluster_by=["raceId", "driverId"], sized_by=lambda: laps)
    assert stored.count() == 60
    assert sum(name.endswith(".parquet") for name in os.listdir(path)) > 8


@pytest.mark.parametrize("touched_by", [None, 0])
def test_streamed_laps_are_read_in_as_many_partitions(spark, laps, scratch_dir, touched_by):
    write_batch(laps, f"{scratch_dir}/laps", 0)
    current = read_current(spark, f"{scratch_dir}/laps", LAP_KEYS, RAW_SCHEMAS["lap_times"], touched_by)
    assert ", 20), REPARTITION_BY_NUM" in current._jdf.queryExecution().executedPlan().toString()
    assert current.count() == 60


def test_snapshots_are_built_from_small_splits(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(storage, "SPLIT", "1k")
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.range(80).repartition(16).write.parquet(f"{scratch_dir}/source")

    def build():
        return spark.read.parquet(f"{scratch_dir}/source").withColumn("task", F.spark_partition_id())

    assert build().select("task").distinct().count() < 16
    stored = reuse_or_write(spark, build, f"{scratch_dir}/snapshot")
    assert stored.select("task").distinct().count() == 16
    assert spark.conf.get(setting) == before


def planned(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("plan", [
    lambda master: training_features(master, 9),
    lambda master: asof_features(master, 2, 8),
    lambda master: backtest_rows(master, 2, 8),
], ids=["training_features", "asof_features", "backtest_rows"])
def test_careers_are_the_same_from_more_tasks(spark, monkeypatch, plan):
    rows = [(10 * date + second, driver, date, dt.date(1990, 1, date), (driver + date) % 5, (driver * date + second) % 7 + 1,
             float(driver), "F", "S", dt.date(1960, 5, 5))
            for date in range(1, 9) for driver in range(1, 7) for second in range(1 + (driver == 1))]
    master = spark.createDataFrame(rows, "raceId long, driverId long, race_d_rank int, race_date date, grid int, "
                                         "positionOrder int, points double, forename string, surname string, dob date")
    in_one = sorted(map(str, plan(master).collect()))
    monkeypatch.setattr(partitions, "RESULTS", 5)
    spread = plan(master)
    assert ", 12), REPARTITION_BY_NUM" in planned(spread)
    assert in_one and sorted(map(str, spread.collect())) == in_one


def test_constructor_shares_are_the_same_from_more_tasks(spark, monkeypatch):
    races = spark.createDataFrame([(race, dt.date(1990, 1, race)) for race in range(1, 9)], "raceId long, date date")
    results = spark.createDataFrame([(race, driver, driver % 3, (driver + race) % 6 + 1) for race in range(1, 9) for driver in range(6)],
                                    "raceId long, driverId long, constructorId long, positionOrder int")
    in_one = sorted(constructor_podium_share(results, races).collect())
    monkeypatch.setattr(partitions, "RESULTS", 4)
    spread = constructor_podium_share(results, races)
    assert ", 12), REPARTITION_BY_NUM" in planned(spread)
    assert len(in_one) == 48 and sorted(spread.collect()) == in_one


def test_lap_detail_shuffles_laps_and_results_once(spark, laps, monkeypatch):
    results = spark.createDataFrame(
        [(race, driver, "F", f"S{driver}", dt.date(2015, 5, 1), "Town", "Land", "Ring", 1, driver) for race in range(9) for driver in (1, 2)],
        "raceId long, driverId long, forename string, surname string, race_date date, location string, country string, name string, "
        "grid int, position int")
    monkeypatch.setattr(jobs, "read_table", lambda *_: laps)
    monkeypatch.setattr(jobs, "master", lambda *_: results)
    monkeypatch.setattr(jobs, "_snapshot_path", lambda *_: "")
    monkeypatch.setattr(jobs, "reuse_or_write", lambda spark, build, *_, **__: build())
    built = jobs.lap_detail(spark, "")
    assert planned(built).count(", 20), REPARTITION_BY_NUM") == 2
    assert "ENSURE_REQUIREMENTS" not in planned(built)
    assert sorted((r.raceId, r.driverId, r.lap, r.dp_name) for r in built.collect()) == [
        (race, driver, lap, f"{driver}:F S{driver}" if race < 9 else "NA:NA NA") for race in range(10) for driver in (1, 2) for lap in (1, 2, 3)]
