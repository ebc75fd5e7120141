"""Cleaning of each raw table into the typed, trimmed form later jobs join.

Each function is a projection (plus, for the lap and pit-stop feeds, the reduction
to current rows), so Catalyst prunes the unread columns down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.columns import (
    lap_clock_millis,
    millis_of_day,
    parse_dmy,
    plain_decimal,
    repair_mojibake,
)
from paddock.operators.dedupe import valid_laps, valid_stops


def clean_results(results: DataFrame) -> DataFrame:
    """Results without their text duplicates; race time and coarse fastest lap in ms.

    `f_time` is the race time as a clock value (milliseconds modulo one day), and
    `fastestLapTime` the first five characters of the text read as minutes:seconds.
    """
    return results.select(
        "resultId", "raceId", "driverId", "constructorId", "number", "grid", "position",
        "positionOrder", "points", "laps", "fastestLap", "rank",
        lap_clock_millis("fastestLapTime").alias("fastestLapTime"),
        "fastestLapSpeed", "statusId",
        millis_of_day("milliseconds").alias("f_time"),
    )


def clean_drivers(drivers: DataFrame) -> DataFrame:
    """Driver names and nationality as stored, and the birth date parsed from d/M/yyyy."""
    return drivers.select(
        "driverId", "forename", "surname", parse_dmy("dob").alias("dob"), "nationality"
    )


def clean_circuits(circuits: DataFrame) -> DataFrame:
    """Circuits with names and locations repaired from broken encoding."""
    return circuits.select(
        "circuitId",
        repair_mojibake("name").alias("name"),
        repair_mojibake("location").alias("location"),
        "country", "lat", "lng",
    )


def clean_constructors(constructors: DataFrame) -> DataFrame:
    return constructors.select(
        "constructorId", F.col("name").alias("c_name"), F.col("nationality").alias("c_nationality")
    )


def clean_pit_stops(pit_stops: DataFrame) -> DataFrame:
    """Current pit stops with the duration text as numeric seconds (null if not a number)."""
    return valid_stops(pit_stops, values=("lap", "time", "duration")).select(
        "raceId", "driverId", "stop", "lap", "time", plain_decimal("duration").alias("ps_duration")
    )


def clean_races(races: DataFrame) -> DataFrame:
    return races.select(
        "raceId",
        F.col("year").alias("race_year"),
        F.col("round").alias("race_round"),
        "circuitId",
        F.col("name").alias("race_name"),
        F.col("date").alias("race_date"),
        F.col("time").alias("race_time"),
    )


def clean_lap_times(lap_times: DataFrame) -> DataFrame:
    """Current laps with the lap time as a clock value in milliseconds."""
    return valid_laps(lap_times, values=("position", "milliseconds")).select(
        "raceId", "driverId", "lap", "position", millis_of_day("milliseconds").alias("l_time")
    )
