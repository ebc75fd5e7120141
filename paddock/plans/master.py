"""The master race-results table: one row per result with every attribute joined.

Built as a star join of the cleaned results to their dimensions, plus two
per-(race, driver) roll-ups of the lap and pit-stop feeds.  The roll-ups are
aggregated before they are joined, so the large lap feed never meets the results
table row for row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.aggregates import strict_sum
from paddock.operators.dedupe import valid_laps
from paddock.operators.partitions import partition_by
from paddock.operators.ranking import bucketed_dense_rank
from paddock.plans import cleaning

STAR_COLUMNS = [
    "raceId", "driverId", "constructorId", "grid", "position", "positionOrder", "points",
    "laps", "fastestLap", "rank", "fastestLapTime", "fastestLapSpeed", "statusId", "f_time",
    "forename", "surname", "dob", "nationality", "race_year", "race_round", "circuitId",
    "race_name", "race_date", "race_time", "c_name", "c_nationality", "name", "location",
    "country", "lat", "lng", "status", "race_d_rank",
]

MASTER_COLUMNS = [c for c in STAR_COLUMNS if c != "fastestLapTime"] + [
    "fl_position", "fastestLapTime", "fastestDriverTime",
    "total_stops", "stop_count", "total_p_duration", "avg_p_duration",
]


def race_date_ranks(results: DataFrame, races: DataFrame) -> DataFrame:
    """(race_date, race_d_rank): dense rank of the dates of races that have results.

    Only the distinct race ids of the results meet the calendar (a semi join), so
    the rank costs one partial-aggregated pass over a single column of results.
    """
    entered = results.select("raceId").distinct()
    dates = races.join(entered, "raceId", "left_semi").select(F.col("date").alias("race_date"))
    return bucketed_dense_rank(dates, "race_date", F.year(F.col("_v")), "race_d_rank")


def results_star_join(results: DataFrame, drivers: DataFrame, races: DataFrame,
                      constructors: DataFrame, circuits: DataFrame,
                      finish_status: DataFrame, date_ranks: DataFrame | None = None) -> DataFrame:
    """Cleaned results left-joined to drivers, races, constructors, circuits and statuses.

    Every results row survives (an unknown id gives nulls).  `race_d_rank` is the
    dense rank of the race date over the races that have results.  The planner broadcasts
    the lookups that it measures to be small.
    `date_ranks` supplies ranks computed over a larger set of results (used when
    only part of the table is rebuilt).
    """
    if date_ranks is None:
        date_ranks = race_date_ranks(results, races)
    # The rank is attached to the race dimension (one row per race), so the fact
    # table is joined on raceId only and never shuffled by date.
    ranked_races = cleaning.clean_races(races).join(date_ranks, "race_date", "left")
    return (
        cleaning.clean_results(results).drop("resultId", "number")
        .join(cleaning.clean_drivers(drivers), "driverId", "left")
        .join(ranked_races, "raceId", "left")
        .join(cleaning.clean_constructors(constructors), "constructorId", "left")
        .join(cleaning.clean_circuits(circuits), "circuitId", "left")
        .join(finish_status.select("statusId", "status"), "statusId", "left")
        .select(*STAR_COLUMNS)
    )


def fastest_laps(lap_times: DataFrame) -> DataFrame:
    """Each driver's fastest current lap(s) per race, its position, and the race's best time.

    Tied laps all give rows.  The feed is hash-partitioned once by race: the
    reduction to current laps and both minima (windows over the race) then reuse
    that partitioning, so the largest table is shuffled a single time.  A race is
    bounded in size (drivers x laps), so no partition can run hot.
    """
    laps = valid_laps(partition_by(lap_times, "raceId"), values=("position", "milliseconds"))
    by_race = Window.partitionBy("raceId")
    by_driver = Window.partitionBy("raceId", "driverId")
    return (
        laps.withColumn("fastestDriverTime", F.min("milliseconds").over(by_race))
        .withColumn("_driver_best", F.min("milliseconds").over(by_driver))
        .where(F.col("milliseconds") == F.col("_driver_best"))
        .select(
            "raceId", "driverId",
            F.col("position").alias("fl_position"),
            F.col("milliseconds").alias("fastestLapTime"),
            "fastestDriverTime",
        )
    )


def pit_stop_summary(pit_stops: DataFrame) -> DataFrame:
    """Per race and driver: sum of stop numbers, stop count, strict total and mean duration."""
    stops = cleaning.clean_pit_stops(pit_stops.repartition("raceId", "driverId"))
    return stops.groupBy("raceId", "driverId").agg(
        F.sum("stop").cast("long").alias("total_stops"),
        F.count(F.lit(1)).alias("stop_count"),
        strict_sum("ps_duration").alias("total_p_duration"),
        F.avg("ps_duration").alias("avg_p_duration"),
    )


def master_table(tables: dict[str, DataFrame], date_ranks: DataFrame | None = None) -> DataFrame:
    """The master table from the raw tables (keyed by table name).

    A result row is repeated once per tied fastest lap of its driver in the race;
    without laps or stops the added columns are null.
    """
    star = results_star_join(
        tables["results"], tables["drivers"], tables["races"], tables["constructors"],
        tables["circuits"], tables["finish_status"], date_ranks,
    ).drop("fastestLapTime")
    keys = ["raceId", "driverId"]
    return (
        star.join(fastest_laps(tables["lap_times"]), keys, "left")
        .join(pit_stop_summary(tables["pit_stops"]), keys, "left")
        .select(*MASTER_COLUMNS)
    )
