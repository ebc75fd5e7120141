"""Live tables kept current while the lap and pit-stop feeds stream in.

Each job streams its feed into a table of batches (see `feeds`) and, in the same micro-batch, computes its derived
table anew for the races of that batch.  Calling a job runs the stream over all available input and returns the
table; calling it again resumes from its checkpoint and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from paddock.functions.columns import millis_of_day
from paddock.plans.dashboard import head_to_head
from paddock.plans.master import pit_stop_summary
from paddock.sources.schemas import LAP_TIMES, PIT_STOPS
from paddock.streaming.feeds import read_current, read_derived, read_feed, run_feed, write_batch

LAP_KEYS = ["raceId", "driverId", "lap"]
STOP_KEYS = ["raceId", "driverId", "stop"]

FASTEST = StructType([StructField("raceId", LongType()), StructField("driverId", LongType()),
                      StructField("lap", IntegerType()), StructField("milliseconds", LongType())])
PIT_SUMMARY = StructType([
    StructField("raceId", LongType()), StructField("driverId", LongType()),
    StructField("total_stops", LongType()), StructField("stop_count", LongType()),
    StructField("total_p_duration", DoubleType()), StructField("avg_p_duration", DoubleType()),
])
HEAD_TO_HEAD = StructType([StructField("raceId", LongType()), StructField("lap", IntegerType())] + [
    StructField(c, DoubleType())
    for c in ("d1_time", "d2_time", "lap_diff", "d1_total", "d2_total", "total_diff")])


def lap_feed_upsert(spark: SparkSession, data_dir: str, out: str,
                    files_per_batch: int | None = None) -> DataFrame:
    """Stream the lap feed into a lap table with one current row per (race, driver, lap)."""
    run_feed(read_feed(spark, data_dir, "lap_times", LAP_TIMES, files_per_batch),
             lambda batch, batch_id: write_batch(batch, f"{out}/laps", batch_id), f"{out}/checkpoint")
    return read_current(spark, f"{out}/laps", LAP_KEYS, LAP_TIMES)


def _race_fastest(laps: DataFrame) -> DataFrame:
    best = F.min("milliseconds").over(Window.partitionBy("raceId"))
    return (laps.withColumn("_best", best).where(F.col("milliseconds") == F.col("_best"))
            .select("raceId", "driverId", "lap", "milliseconds"))


def live_fastest_lap_stream(spark: SparkSession, data_dir: str, out: str,
                            files_per_batch: int | None = None) -> DataFrame:
    """Each race's fastest current lap(s) and who set them, kept current as laps stream in."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out}/laps", batch_id)
        laps = read_current(spark, f"{out}/laps", LAP_KEYS, LAP_TIMES, touched_by=batch_id)
        write_batch(_race_fastest(laps), f"{out}/fastest", batch_id)

    run_feed(read_feed(spark, data_dir, "lap_times", LAP_TIMES, files_per_batch), handle, f"{out}/checkpoint")
    return read_derived(spark, f"{out}/fastest", FASTEST)


def live_pit_summary_stream(spark: SparkSession, data_dir: str, out: str,
                            files_per_batch: int | None = None) -> DataFrame:
    """Per race and driver pit-stop totals, kept current as stops stream in."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out}/stops", batch_id)
        stops = read_current(spark, f"{out}/stops", STOP_KEYS, PIT_STOPS, touched_by=batch_id)
        write_batch(pit_stop_summary(stops), f"{out}/summary", batch_id)

    run_feed(read_feed(spark, data_dir, "pit_stops", PIT_STOPS, files_per_batch), handle, f"{out}/checkpoint")
    return read_derived(spark, f"{out}/summary", PIT_SUMMARY)


def live_head_to_head_stream(spark: SparkSession, data_dir: str, out: str, race_id: int,
                             d1: int, d2: int, files_per_batch: int | None = None) -> DataFrame:
    """Head-to-head of two drivers in one race, kept current as that race's laps stream in.

    The stream is filtered to the race and the two drivers before anything else,
    and each batch recomputes the (one-race) comparison from the current laps.
    """
    if d1 == d2:
        raise ValueError("the two drivers must differ")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out}/laps", batch_id)
        current = read_current(spark, f"{out}/laps", LAP_KEYS, LAP_TIMES, touched_by=batch_id)
        laps = current.select("raceId", "driverId", "lap", millis_of_day("milliseconds").alias("l_time"))
        compared = head_to_head(laps, race_id, d1, d2).withColumn("raceId", F.lit(race_id).cast("long"))
        write_batch(compared, f"{out}/head_to_head", batch_id)

    feed = read_feed(spark, data_dir, "lap_times", LAP_TIMES, files_per_batch).where(
        (F.col("raceId") == race_id) & F.col("driverId").isin(d1, d2))
    run_feed(feed, handle, f"{out}/checkpoint")
    return read_derived(spark, f"{out}/head_to_head", HEAD_TO_HEAD).drop("raceId")
