"""Official results held against the laps that the timing feed delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.columns import full_clock_millis
from paddock.operators.dedupe import valid_laps
from paddock.operators.partitions import partition_by


def results_timing_reconciliation(results: DataFrame, lap_times: DataFrame) -> DataFrame:
    """Per result of a timed race: laps timed, missing and extra, and how far total and best time differ.

    The feed is shuffled once, by race and driver: current laps and each driver's list of them, which the length
    of a race bounds, are both made in that partitioning.  A gap with an unknown side is null.
    """
    feed = partition_by(lap_times.select("raceId", "driverId", "lap", "milliseconds", "loaded_at"), "raceId", "driverId")
    driven = valid_laps(feed, ["milliseconds"]).groupBy("raceId", "driverId").agg(
        F.collect_list(F.struct("lap", "milliseconds")).alias("_laps"), F.min("milliseconds").alias("best_ms"))
    timed_races = lap_times.select("raceId").distinct()
    entries = results.join(timed_races, "raceId", "left_semi").join(driven, ["raceId", "driverId"], "left")

    timed = F.filter("_laps", lambda one: one["lap"].between(1, F.col("laps")))
    counted = entries.withColumn("_timed", F.coalesce(timed, F.array())).withColumns({
        "timed_laps": F.size("_timed").cast("long"),
        "extra_laps": (F.coalesce(F.size("_laps"), F.lit(0)) - F.size("_timed")).cast("long"),
        "_sum": F.aggregate("_timed", F.lit(0).cast("long"), lambda total, one: total + one["milliseconds"]),
    }).withColumn("missing_laps", F.col("laps") - F.col("timed_laps"))
    whole = (F.col("missing_laps") == 0) & (F.col("laps") > 0)
    return counted.withColumn("timed_ms", F.when(whole, F.col("_sum"))).select(
        "resultId", "raceId", "driverId", "timed_laps", "missing_laps", "extra_laps", "timed_ms",
        (F.col("timed_ms") - F.col("milliseconds")).alias("time_gap"), "best_ms",
        (F.col("best_ms") - full_clock_millis("fastestLapTime")).alias("best_gap"))
