"""Race analysis from the lap and pit-stop feeds: running order, pit-stop cost and
per-driver running totals.

All are grouped or windowed by race keys, so the feeds are shuffled by race and no
group outgrows a race (drivers times laps).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.columns import millis_of_day
from paddock.operators.dedupe import valid_laps, valid_stops
from paddock.operators.partitions import partition_by


def position_changes(lap_times: DataFrame, results: DataFrame) -> DataFrame:
    """Per race and driver with current laps: how the running order moved.

    `start_position` is the running order after the driver's first lap and
    `final_position` after the last; `best_position` the best reached; `laps_led`
    the laps completed in first place.  `grid` is the driver's largest grid slot in
    the race's results, and `positions_gained` is grid minus final position (null for
    a pit-lane start, grid 0, or a driver without a result).
    """
    laps = valid_laps(partition_by(lap_times, "raceId"), values=("position",))
    moves = laps.groupBy("raceId", "driverId").agg(
        F.count(F.lit(1)).alias("laps"),
        F.min_by("position", "lap").alias("start_position"),
        F.max_by("position", "lap").alias("final_position"),
        F.min("position").alias("best_position"),
        F.count_if(F.col("position") == 1).alias("laps_led"),
    )
    grids = results.groupBy("raceId", "driverId").agg(F.max("grid").alias("grid"))
    return moves.join(grids, ["raceId", "driverId"], "left").select(
        "raceId", "driverId", "grid", "start_position", "final_position", "best_position",
        "laps_led", "laps",
        F.when(F.col("grid") > 0, F.col("grid") - F.col("final_position")).alias("positions_gained"),
    )


def pit_stop_effect(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Per current pit stop: in-lap and out-lap times against the driver's median lap.

    The in-lap is the lap the stop was made on and the out-lap the next one;
    `time_lost_ms` is their sum minus twice the driver's median current lap time in
    that race (null when either lap is missing).  Stops sharing a lap share its laps.
    The lap feed is shuffled once; a driver's laps of one race travel as a map.
    """
    keys = ["raceId", "driverId"]
    timed = F.when(F.col("lap").isNotNull(), F.struct("lap", "milliseconds"))
    laps = valid_laps(partition_by(lap_times, *keys), values=("milliseconds",)).groupBy(*keys).agg(
        F.median("milliseconds").alias("median_lap_ms"),
        F.map_from_entries(F.collect_list(timed)).alias("lap_ms"))
    stops = valid_stops(pit_stops.repartition(*keys), values=("lap",)).select(*keys, "stop", "lap")
    return (stops.join(laps, keys, "left")
            .withColumn("in_lap_ms", F.try_element_at("lap_ms", F.col("lap")))
            .withColumn("out_lap_ms", F.try_element_at("lap_ms", F.col("lap") + 1))
            .select("raceId", "driverId", "stop", "lap", "in_lap_ms", "out_lap_ms", "median_lap_ms",
                    (F.col("in_lap_ms") + F.col("out_lap_ms") - 2 * F.col("median_lap_ms"))
                    .alias("time_lost_ms")))


def lap_running_totals(lap_times: DataFrame) -> DataFrame:
    """Per race, driver and current lap: the lap time and the driver's running total.

    `running_total_ms` sums the driver's lap times over laps 1..lap and is null from
    the first lap number the driver lacks onward.  Up to that lap, two drivers'
    comparison in a race is a join of two slices of this table, whose size does not
    grow with the square of the field as one row per pair would.  The window runs per
    (race, driver), which is bounded by the laps of one race.
    """
    laps = valid_laps(partition_by(lap_times, "raceId"), values=("milliseconds",)).select(
        "raceId", "driverId", "lap", millis_of_day("milliseconds").alias("l_time"))
    upto = Window.partitionBy("raceId", "driverId").orderBy("lap").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    complete = F.row_number().over(Window.partitionBy("raceId", "driverId").orderBy("lap")) == F.col("lap")
    return laps.select(
        "raceId", "driverId", "lap", "l_time",
        F.when(complete, F.sum("l_time").over(upto)).alias("running_total_ms"),
    )
