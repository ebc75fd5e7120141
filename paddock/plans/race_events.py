"""What happened during races: overtakes, close battles, changes of pace and traffic in the pit lane.

The feeds are shuffled once, by race.  Nothing here outgrows a race, and no pairs of drivers are written out except
those who run next to each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from paddock.functions.columns import clock_of_day_millis
from paddock.operators.dedupe import valid_stops
from paddock.operators.partitions import partition_by
from paddock.operators.segments import steady_stretches_of_each
from paddock.plans.cleaning import clean_lap_times, clean_pit_stops
from paddock.plans.race_analysis import lap_running_totals


def race_passes(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Per race and lap: the overtakes since the lap before, and those in which one of the two had stopped.

    An overtake is a pair of drivers with both laps whose order differs between them.  `pit_passes` counts those with
    a stop of either driver on one of the two laps, and is null for races without any stop.
    """
    stops = clean_pit_stops(pit_stops.repartition("raceId")).select("raceId", "driverId", "lap", F.lit(True).alias("stopped"))
    with_stops = stops.select("raceId", F.lit(True).alias("has_stops")).distinct()
    laps = clean_lap_times(partition_by(lap_times, "raceId")).join(stops.distinct(), ["raceId", "driverId", "lap"], "left")
    driver = Window.partitionBy("raceId", "driverId").orderBy("lap")
    moves = laps.select(
        "raceId", "lap", "position", F.lag("lap").over(driver).alias("last_lap"), F.lag("position").over(driver).alias("before"),
        F.coalesce("stopped", F.lag("stopped").over(driver), F.lit(False)).alias("stopped"),
    ).where(F.col("last_lap") == F.col("lap") - 1)
    orders = moves.groupBy("raceId", "lap").agg(
        F.collect_list(F.struct("before", "position", "stopped")).alias("cars")).where(F.size("cars") > 1)

    def passes(counts: Column | None = None) -> Column:
        def overtaken(car: Column) -> Column:
            def behind_now(other: Column) -> Column:
                passed = (other["before"] < car["before"]) & (other["position"] > car["position"])
                return passed if counts is None else passed & (car["stopped"] | other["stopped"])
            return F.size(F.filter("cars", behind_now))
        return F.aggregate("cars", F.lit(0).cast("long"), lambda n, car: n + overtaken(car))

    return orders.join(with_stops, "raceId", "left").select(
        "raceId", "lap", F.size("cars").cast("long").alias("drivers"), passes().alias("passes"),
        F.when(F.col("has_stops"), passes(F.lit(True))).alias("pit_passes"))


def close_battles(lap_times: DataFrame, max_gap: int = 1000, min_laps: int = 3) -> DataFrame:
    """Pairs of drivers who were next to each other within `max_gap` milliseconds for `min_laps` successive laps or more.

    Drivers are ordered by their total time after each lap, with ties by id; those who lack an earlier lap have none.
    """
    totals = lap_running_totals(lap_times).where(F.col("running_total_ms").isNotNull())
    order = Window.partitionBy("raceId", "lap").orderBy("running_total_ms", "driverId")
    pairs = totals.select(
        "raceId", "lap", F.col("driverId").alias("ahead"), F.lead("driverId").over(order).alias("behind"),
        (F.lead("running_total_ms").over(order) - F.col("running_total_ms")).alias("gap"),
    ).where(F.col("gap") <= max_gap).withColumns({"d1": F.least("ahead", "behind"), "d2": F.greatest("ahead", "behind")})
    pair = Window.partitionBy("raceId", "d1", "d2").orderBy("lap")
    runs = pairs.withColumn("run", F.col("lap") - F.row_number().over(pair))
    run = Window.partitionBy("raceId", "d1", "d2", "run").orderBy("lap")
    return runs.withColumn("changed", F.lag("ahead").over(run) != F.col("ahead")).groupBy("raceId", "d1", "d2", "run").agg(
        F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"), F.min("gap").alias("min_gap"),
        F.count_if("changed").alias("lead_changes"), F.count("*").alias("laps"),
    ).where(F.col("laps") >= min_laps).drop("run", "laps")


def pace_phases(lap_times: DataFrame, penalty: int = 20_000) -> DataFrame:
    """The phases of steady pace of each driver in each race, from the cheapest cut of their laps.

    See `paddock.operators.segments.steady_stretches` for the cost, in milliseconds.  A missing lap ends no phase.
    """
    keys = ["raceId", "driverId"]
    laps = clean_lap_times(partition_by(lap_times, *keys)).groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("lap", "l_time"))).alias("laps"))
    schema = T.StructType.fromDDL("raceId bigint, driverId bigint, phase int, first_lap int, last_lap int, laps bigint, median_ms double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, sizes = batch["laps"].flatten(), batch["laps"].value_lengths().to_numpy()
            times = rows.field("l_time").to_numpy().tolist()
            series = [times[end - n:end] for n, end in zip(sizes.tolist(), np.cumsum(sizes).tolist(), strict=True)]
            phases = [(at, number, *phase) for at, cut in enumerate(steady_stretches_of_each(series, penalty))
                      for number, phase in enumerate(cut, 1)]
            of, number, size, median = (pa.array(c) for c in zip(*phases, strict=True)) if phases else [pa.array([], "int64")] * 4
            last = np.cumsum(size.to_numpy()) - 1  # phases follow one another through all rows
            first = last - size.to_numpy() + 1
            columns = [batch["raceId"].take(of), batch["driverId"].take(of), number, rows.field("lap").take(pa.array(first)),
                       rows.field("lap").take(pa.array(last)), size, median]
            arrow = to_arrow_schema(schema)
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

    return laps.mapInArrow(run, schema)


def pit_lane_traffic(pit_stops: DataFrame) -> DataFrame:
    """Per race: its stops, the most cars in the pit lane at once and since when, and how long two or more shared it.

    Cars enter and leave in the order of time, and a running sum counts those inside.  Overlapping stops of a driver are
    joined first, so that the car counts once.  Stops without a valid time of day or length are left out.
    """
    stops = valid_stops(pit_stops.repartition("raceId"), values=("time", "milliseconds")).select(
        "raceId", "driverId", clock_of_day_millis("time").alias("start"), "milliseconds",
    ).where(F.col("start").isNotNull() & (F.col("milliseconds") >= 1)).withColumn("end", F.col("start") + F.col("milliseconds"))
    driver = Window.partitionBy("raceId", "driverId").orderBy("start", "end")
    before = F.max("end").over(driver.rowsBetween(Window.unboundedPreceding, -1))
    stays = stops.withColumn("inside_until", before).select(
        "raceId", F.greatest("start", "inside_until").alias("from"), "end").where(F.col("from") < F.col("end"))
    moves = stays.select("raceId", F.inline(F.array(
        F.struct(F.col("from").alias("at"), F.lit(1).alias("cars")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("cars")))))
    race = Window.partitionBy("raceId").orderBy("at")
    inside = moves.groupBy("raceId", "at").agg(F.sum("cars").alias("cars")).select(
        "raceId", "at", F.sum("cars").over(race).alias("cars"), (F.lead("at").over(race) - F.col("at")).alias("lasts"))
    traffic = inside.groupBy("raceId").agg(
        F.max(F.struct("cars", (-F.col("at")).alias("at"))).alias("peak"),
        F.coalesce(F.sum(F.when(F.col("cars") >= 2, F.col("lasts"))), F.lit(0)).alias("shared_ms"))
    return stops.groupBy("raceId").agg(F.count("*").alias("stops")).join(traffic, "raceId").select(
        "raceId", "stops", F.col("peak.cars").alias("peak_cars"), (-F.col("peak.at")).alias("peak_from"), "shared_ms")
