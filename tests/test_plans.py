"""Plan checks: work stays in the JVM, and the lap feed is shuffled once."""

import pytest

from helpers import sf_dir
from paddock import jobs

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF", "MapInArrow")

JOBS = ["most_wins", "fastest_laps", "lap_detail", "career_table", "asof_features", "backtest",
        "confusion_tests", "age_by_decade", "median_race_time", "cumulative_leaderboard_all_dims",
        "raw_validation_report", "position_changes", "head_to_head", "training_features"]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_in_the_plan(spark, name):
    plan = physical_plan(getattr(jobs, name)(spark, sf_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_lap_feed_is_shuffled_once_for_fastest_laps(spark):
    plan = physical_plan(jobs.fastest_laps(spark, sf_dir("sf0.001")))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Exchange hashpartitioning(raceId" in plan


def test_pit_stop_effect_shuffles_each_feed_once(spark):
    plan = physical_plan(jobs.pit_stop_effect(spark, sf_dir("sf0.001")))
    assert plan.count("Exchange hashpartitioning") == 2
    assert plan.count("Exchange hashpartitioning(raceId#") == 2


def test_validation_report_never_shuffles_by_lap(spark):
    plan = physical_plan(jobs.raw_validation_report(spark, sf_dir("sf0.001")))
    by_key = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert by_key and not any("lap#" in line or "stop#" in line for line in by_key)


def test_fixed_lookups_are_broadcast_and_scans_are_pruned(spark):
    plan = physical_plan(jobs.results_star_join(spark, sf_dir("sf0.001")))
    assert plan.count("BroadcastExchange") >= 3
    # The results scan reads only the columns the star join keeps.
    results_scan = [line for line in plan.splitlines() if "results.parquet" in line][0]
    assert "positionText" not in results_scan and "resultId" not in results_scan


def test_hot_driver_join_is_split_by_adaptive_execution(spark):
    # With broadcasts off and a low skew threshold, the results-to-drivers join must
    # run as a sort-merge join whose hot partition (the driver entered in most races)
    # is split by adaptive execution instead of landing in one task.
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        from pyspark.sql import functions as F
        from paddock.plans import cleaning
        from paddock.sources.archive import read_table
        # A skewed partition is split along map outputs; the small test file is a single
        # map task, so spread it over several first, as a large input would be.
        results = read_table(spark, sf_dir("sf0.1"), "results").repartition(16)
        drivers = cleaning.clean_drivers(read_table(spark, sf_dir("sf0.1"), "drivers"))
        joined = results.join(drivers, "driverId", "left").select("raceId", "driverId", "forename")
        rows = joined.collect()
        plan = physical_plan(joined)
        assert "SortMergeJoin(skew=true)" in plan and "AQEShuffleRead skewed" in plan, plan[:2000]
        assert len(rows) == results.count()
        assert sum(1 for r in rows if r.driverId == 1) == results.where(F.col("driverId") == 1).count()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
