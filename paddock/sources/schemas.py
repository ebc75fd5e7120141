"""Declared schemas of the raw race archive.

Every job reads the archive with these schemas instead of inferring types, so a
file with a missing column or a wrong type fails at load time rather than deep
inside a join.  Columns are matched by name; extra columns in a file are ignored.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RACES = _schema(
    ("raceId", LongType()),
    ("year", IntegerType()),
    ("round", IntegerType()),
    ("circuitId", LongType()),
    ("name", StringType()),
    ("date", DateType()),
    ("time", StringType()),
    ("url", StringType()),
)

RESULTS = _schema(
    ("resultId", LongType()),
    ("raceId", LongType()),
    ("driverId", LongType()),
    ("constructorId", LongType()),
    ("number", IntegerType()),
    ("grid", IntegerType()),
    ("position", IntegerType()),
    ("positionText", StringType()),
    ("positionOrder", IntegerType()),
    ("points", DoubleType()),
    ("laps", IntegerType()),
    ("time", StringType()),
    ("milliseconds", LongType()),
    ("fastestLap", IntegerType()),
    ("rank", IntegerType()),
    ("fastestLapTime", StringType()),
    ("fastestLapSpeed", DoubleType()),
    ("statusId", LongType()),
)

LAP_TIMES = _schema(
    ("raceId", LongType()),
    ("driverId", LongType()),
    ("lap", IntegerType()),
    ("position", IntegerType()),
    ("time", StringType()),
    ("milliseconds", LongType()),
    ("loaded_at", TimestampNTZType()),
)

PIT_STOPS = _schema(
    ("raceId", LongType()),
    ("driverId", LongType()),
    ("stop", IntegerType()),
    ("lap", IntegerType()),
    ("time", StringType()),
    ("duration", StringType()),
    ("milliseconds", LongType()),
    ("loaded_at", TimestampNTZType()),
)

DRIVERS = _schema(
    ("driverId", LongType()),
    ("driverRef", StringType()),
    ("number", IntegerType()),
    ("code", StringType()),
    ("forename", StringType()),
    ("surname", StringType()),
    ("dob", StringType()),
    ("nationality", StringType()),
    ("url", StringType()),
)

CIRCUITS = _schema(
    ("circuitId", LongType()),
    ("circuitRef", StringType()),
    ("name", StringType()),
    ("location", StringType()),
    ("country", StringType()),
    ("lat", DoubleType()),
    ("lng", DoubleType()),
    ("alt", DoubleType()),
    ("url", StringType()),
)

CONSTRUCTORS = _schema(
    ("constructorId", LongType()),
    ("constructorRef", StringType()),
    ("name", StringType()),
    ("nationality", StringType()),
    ("url", StringType()),
)

FINISH_STATUS = _schema(
    ("statusId", LongType()),
    ("status", StringType()),
)

EUROPEAN_COUNTRIES = _schema(
    ("country", StringType()),
)

# Table name -> declared schema, in the order the archive lists its tables.
RAW_SCHEMAS: dict[str, StructType] = {
    "races": RACES,
    "results": RESULTS,
    "lap_times": LAP_TIMES,
    "pit_stops": PIT_STOPS,
    "drivers": DRIVERS,
    "circuits": CIRCUITS,
    "constructors": CONSTRUCTORS,
    "finish_status": FINISH_STATUS,
    "european_countries": EUROPEAN_COUNTRIES,
}

# Lookup tables whose size does not grow with the archive (a few hundred rows at
# most), so joining them by broadcast is safe at any scale.
FIXED_SIZE_TABLES = frozenset({"circuits", "constructors", "finish_status", "european_countries"})
