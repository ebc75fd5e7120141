"""Ingest, profiling and data-quality checks of the raw archive."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.columns import parse_dmy, plain_decimal, repair_mojibake
from paddock.operators.dedupe import latest_rows
from paddock.sources.archive import read_table, table_path
from paddock.sources.schemas import RAW_SCHEMAS

FEED_KEYS = {
    "lap_times": ["raceId", "driverId", "lap"],
    "pit_stops": ["raceId", "driverId", "stop"],
}


def current_rows(name: str, df: DataFrame) -> DataFrame:
    """The valid rows of a table: feeds reduced to their latest delivery per key."""
    if name not in FEED_KEYS:
        return df
    keys = FEED_KEYS[name]
    values = [c for c in df.columns if c not in keys and c != "loaded_at"]
    return latest_rows(df, keys, "loaded_at", values).select(*df.columns)


def raw_ingest_validate(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Read the nine raw tables with declared schemas and write them as typed tables.

    Fails on a missing column or a stored type that differs from the declared one.
    Feeds are written as their valid rows; other tables unchanged.  Each table is
    overwritten whole, so a rerun after a stop replaces partial output.
    Returns one row per table with the rows read and written.
    """
    counts = []
    for name in RAW_SCHEMAS:
        df = read_table(spark, data_dir, name)
        target = f"{out_dir.rstrip('/')}/{name}"
        current_rows(name, df).write.mode("overwrite").parquet(target)
        counts.append((name, df.count(), spark.read.parquet(target).count()))
    return spark.createDataFrame(counts, "table_name string, rows_read bigint, rows_written bigint")


def _profile(name: str, df: DataFrame) -> DataFrame:
    fields = df.schema.fields
    stats = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"_n{i}") for i, f in enumerate(fields)],
    )
    entries = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                 F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"_n{i}").alias("null_count"))
        for i, f in enumerate(fields)
    ])).alias("_e")
    return stats.select(F.lit(name).alias("table_name"), "_rows", entries).select(
        "table_name", "_e.column_name", "_e.position", "_e.data_type",
        F.col("_rows").alias("row_count"), "_e.null_count")


def raw_table_profile(spark: SparkSession, data_dir: str, names=None) -> DataFrame:
    """One row per stored column: position, type as read, row count and null count.

    Tables are read as stored (no declared schema); each is profiled by one scan.
    """
    parts = [_profile(n, spark.read.parquet(table_path(data_dir, n))) for n in (names or RAW_SCHEMAS)]
    return reduce(DataFrame.unionByName, parts)


def _rules(frame: DataFrame, rules: list[str]) -> DataFrame:
    """One (rule, bad_rows) row per column of a one-row frame of counts."""
    entries = F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.coalesce(F.col(r), F.lit(0)).cast("long").alias("bad_rows"))
        for r in rules
    ])).alias("_r")
    return frame.select(entries).select("_r.rule", "_r.bad_rows")


def _feed_copies(feed: DataFrame, keys: list[str]) -> DataFrame:
    """Per feed key: all delivered rows, distinct rows, and the current row's values.

    The feed is shuffled once, by race and driver; both groupings and a join on these two reuse that.
    """
    feed = feed.repartition("raceId", "driverId")
    values = [c for c in feed.columns if c not in keys and c != "loaded_at"]
    copies = feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return copies.groupBy(*keys).agg(
        F.sum("_copies").alias("_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        *[F.max_by(c, "loaded_at").alias(c) for c in values],
    )


def raw_validation_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking each data-quality rule of the archive, one row per rule (0 when clean).

    Each table is aggregated once: the feeds per key (rows, distinct rows, current
    row), results per row with flags for unknown races, drivers and statuses.
    """
    results, races, drivers = tables["results"], tables["races"], tables["drivers"]
    entered = results.select("raceId", "driverId").distinct().withColumn("_entered", F.lit(True))

    laps = _feed_copies(tables["lap_times"], FEED_KEYS["lap_times"]).join(
        entered, ["raceId", "driverId"], "left")
    lap_counts = laps.agg(
        F.sum(F.col("_rows") - F.col("_distinct")).alias("laps_repeated"),
        F.sum(F.col("_distinct") - 1).alias("laps_superseded"),
        F.count_if(F.col("_entered").isNull()).alias("laps_without_result"),
    )

    stops = _feed_copies(tables["pit_stops"], FEED_KEYS["pit_stops"])
    stop_counts = stops.agg(
        F.sum(F.col("_rows") - F.col("_distinct")).alias("stops_repeated"),
        F.count_if(plain_decimal("duration").isNull()).alias("stops_nonnumeric_duration"),
    )

    known = (results
             .join(races.select("raceId", F.lit(True).alias("_race")), "raceId", "left")
             .join(drivers.select("driverId", F.lit(True).alias("_driver")), "driverId", "left")
             .join(tables["finish_status"].select("statusId", F.lit(True).alias("_status")),
                   "statusId", "left"))
    entries = results.groupBy("raceId", "driverId").agg(F.count(F.lit(1)).alias("_n"))
    result_counts = known.agg(
        F.count_if(F.col("_race").isNull()).alias("results_orphan_race"),
        F.count_if(F.col("_driver").isNull()).alias("results_orphan_driver"),
        F.count_if(F.col("_status").isNull()).alias("results_unknown_status"),
    )
    repeat_counts = entries.agg(
        F.sum(F.when(F.col("_n") > 1, F.col("_n"))).alias("results_repeat_entry"))

    driver_counts = drivers.agg(
        F.count_if(F.col("dob").isNull()).alias("drivers_null_dob"),
        F.count_if(F.col("dob").isNotNull() & parse_dmy("dob").isNull()).alias("drivers_bad_dob"),
    )
    race_counts = races.join(results.select("raceId").distinct(), "raceId", "left_anti").agg(
        F.count(F.lit(1)).alias("races_without_results"))
    circuits = tables["circuits"]
    circuit_counts = circuits.agg(F.count_if(
        (repair_mojibake("name") != F.col("name")) | (repair_mojibake("location") != F.col("location"))
    ).alias("circuits_broken_encoding"))

    parts = [
        _rules(result_counts, ["results_orphan_race", "results_orphan_driver", "results_unknown_status"]),
        _rules(repeat_counts, ["results_repeat_entry"]),
        _rules(lap_counts, ["laps_repeated", "laps_superseded", "laps_without_result"]),
        _rules(stop_counts, ["stops_repeated", "stops_nonnumeric_duration"]),
        _rules(driver_counts, ["drivers_null_dob", "drivers_bad_dob"]),
        _rules(race_counts, ["races_without_results"]),
        _rules(circuit_counts, ["circuits_broken_encoding"]),
    ]
    return reduce(DataFrame.unionByName, parts)


def late_lap_arrivals(lap_times: DataFrame, races: DataFrame, hours: int = 48) -> DataFrame:
    """Per race with lap rows: rows delivered, rows delivered late, first and last delivery.

    A row is late when delivered more than `hours` after race day began.  Laps are
    first counted per (race, delivery time), since deliveries come in batches, so
    only those counts meet the race calendar.
    """
    deliveries = lap_times.groupBy("raceId", "loaded_at").agg(F.count(F.lit(1)).alias("_n"))
    dated = deliveries.join(races.select("raceId", F.col("date").alias("race_date")), "raceId", "left")
    deadline = F.col("race_date").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(hours))
    return dated.groupBy("raceId").agg(
        F.max("race_date").alias("race_date"),
        F.sum("_n").cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("loaded_at") > deadline, F.col("_n"))), F.lit(0)).cast("long").alias("late_rows"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    )
