"""Written snapshots: the master table, the dashboard tables, and incremental refresh.

The master snapshot is Parquet partitioned by `race_year`, so readers that filter
on a year prune whole folders.  A build replaces its target whole, and a refresh replaces single years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paddock.operators.partitions import partition_by, range_partition_by
from paddock.plans import cleaning, dashboard
from paddock.plans.master import MASTER_COLUMNS, master_table, race_date_ranks
from paddock.storage import cut_lineage, exists, small_splits


def write_master(df: DataFrame, path: str, results: DataFrame) -> None:
    """Write master rows partitioned by race year.

    Rows are range-partitioned on (race_year, raceId) first, so a busy year is split
    over several tasks while each task writes to few year folders.  `results` has about as many rows, and is
    cheaper to count.
    """
    ranged = range_partition_by(df, "race_year", "raceId", sized_by=results)
    with small_splits(df.sparkSession):
        ranged.write.mode("overwrite").partitionBy("race_year").parquet(path)


def replace_years(df: DataFrame, path: str, emptied: set[int | None]) -> None:
    """Put the rows of `df` in place of their years, and leave the `emptied` years without rows."""
    with small_splits(df.sparkSession):
        (df.repartitionByRange("race_year", "raceId").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("race_year").parquet(path))
    for year in emptied:
        folder = "__HIVE_DEFAULT_PARTITION__" if year is None else year
        df.drop("race_year").limit(0).write.mode("overwrite").parquet(f"{path}/race_year={folder}")


def read_master(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The snapshot with its declared types and the master column order."""
    return spark.read.schema(schema).parquet(path).select(*MASTER_COLUMNS)


def master_table_build(spark: SparkSession, tables: dict[str, DataFrame], path: str) -> DataFrame:
    """Build the master table from the raw tables and write it as a snapshot."""
    master = master_table(tables)
    write_master(master, path, tables["results"])
    return read_master(spark, path, master.schema)


def dashboard_tables_build(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write the lap detail and career tables, both from one master snapshot.

    Returns one row per written table with its row count.
    """
    out = out_dir.rstrip("/")
    master = master_table_build(spark, tables, f"{out}/master")
    laps = dashboard.lap_detail(cleaning.clean_lap_times(partition_by(tables["lap_times"], "raceId", "driverId")), master)
    career = dashboard.career_table(master)
    counts = []
    for name, df in (("lap_detail", laps), ("career", career)):
        with small_splits(spark):
            df.write.mode("overwrite").parquet(f"{out}/{name}")
        counts.append((name, spark.read.parquet(f"{out}/{name}").count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


# Incremental refresh -------------------------------------------------------------

_RESULT_COLUMNS = [
    "resultId", "raceId", "driverId", "constructorId", "number", "grid", "position",
    "positionText", "positionOrder", "points", "laps", "time", "milliseconds", "fastestLap",
    "rank", "fastestLapTime", "fastestLapSpeed", "statusId",
]


def race_fingerprints(tables: dict[str, DataFrame]) -> DataFrame:
    """Per race: an order-independent fingerprint of its results, their count, and a hash of its calendar row."""
    entries = tables["results"].groupBy("raceId").agg(
        F.sum(F.xxhash64(*_RESULT_COLUMNS).cast("decimal(38,0)")).alias("fingerprint"),
        F.count(F.lit(1)).alias("entries"),
    )
    races = tables["races"]
    return entries.join(races.select("raceId", F.xxhash64(*races.columns).alias("calendar")), "raceId", "left")


def feed_watermarks(tables: dict[str, DataFrame]) -> DataFrame:
    """(feed, loaded_at): the latest delivery applied from each feed."""
    deliveries = (tables["lap_times"].select(F.lit("lap_times").alias("feed"), "loaded_at")
                  .unionByName(tables["pit_stops"].select(F.lit("pit_stops").alias("feed"), "loaded_at")))
    return deliveries.groupBy("feed").agg(F.max("loaded_at").alias("loaded_at"))


def _delivered_after(feed: DataFrame, name: str, marks: DataFrame) -> DataFrame:
    """Race ids of feed rows delivered after the feed's recorded watermark."""
    mark = marks.where(F.col("feed") == name).agg(F.max("loaded_at")).scalar()
    return feed.where(mark.isNull() | (F.col("loaded_at") > mark)).select("raceId")


def _write_state(tables: dict[str, DataFrame], state_path: str) -> None:
    race_fingerprints(tables).write.mode("overwrite").parquet(f"{state_path}/fingerprints")
    feed_watermarks(tables).write.mode("overwrite").parquet(f"{state_path}/watermarks")


def start_snapshot(spark: SparkSession, tables: dict[str, DataFrame], snapshot_path: str,
                   state_path: str) -> DataFrame:
    """Build the master snapshot in full and record the state later refreshes start from."""
    master = master_table(tables)
    write_master(master, snapshot_path, tables["results"])
    _write_state(tables, state_path)
    return read_master(spark, snapshot_path, master.schema)


def refresh_master(spark: SparkSession, tables: dict[str, DataFrame], snapshot_path: str,
                   state_path: str) -> DataFrame:
    """Fold new results, calendar rows, laps and pit stops into the master snapshot.

    A race is affected when its results or its calendar row changed, when a lap or stop was delivered after
    the recorded watermark, or when the rank of its date shifted.  The years that affected races are in now, and
    those they were in before, are built anew from the rows of their races alone; a year that is left without
    races becomes empty.  So the snapshot always equals a full rebuild.  The state is written after the snapshot, so a
    rerun after a stop builds the same years again.  Without a snapshot or state everything is built.
    """
    if not all(exists(spark, f"{path}/_SUCCESS") for path in (snapshot_path, f"{state_path}/watermarks")):
        return start_snapshot(spark, tables, snapshot_path, state_path)
    schema = master_table(tables).schema
    old = read_master(spark, snapshot_path, schema)
    marks = spark.read.parquet(f"{state_path}/watermarks")
    known, found = spark.read.parquet(f"{state_path}/fingerprints"), race_fingerprints(tables)
    differs = ~F.lit(True)
    for column in ("fingerprint", "entries", "calendar"):
        differs = differs | ~F.col(f"n.{column}").eqNullSafe(F.col(f"o.{column}"))
    changed = found.alias("n").join(known.alias("o"), "raceId", "full_outer").where(differs).select("raceId")
    for feed in ("lap_times", "pit_stops"):
        changed = changed.unionByName(_delivered_after(tables[feed], feed, marks))
    changed = changed.distinct()

    races = tables["races"]
    ranks = race_date_ranks(tables["results"], races)
    old_ranks = old.select("race_date", "race_d_rank").where(F.col("race_date").isNotNull()).distinct()
    shifted = ranks.alias("n").join(old_ranks.alias("o"), "race_date", "full_outer").where(
        ~F.col("n.race_d_rank").eqNullSafe(F.col("o.race_d_rank"))).select("race_date")

    calendar = races.select("raceId", F.col("year").alias("race_year"), F.col("date").alias("race_date"))
    years = (changed.join(calendar, "raceId", "left").select("race_year")
             .unionByName(old.join(changed, "raceId", "left_semi").select("race_year"))
             .unionByName(shifted.join(calendar, "race_date").select("race_year")).distinct())
    years = {row.race_year for row in years.collect()}  # one value for each season at most
    if years:
        # Races of these years, and results without a calendar row if the null year is among them.
        within = F.col("race_year").isin([y for y in years if y is not None])
        within = within | F.col("race_year").isNull() if None in years else within
        entered = tables["results"].select("raceId").distinct().join(calendar, "raceId", "left").where(within)
        entered = cut_lineage(entered.select("raceId", "race_year"))
        entered_years = entered.select("race_year").distinct()
        part = {name: tables[name].join(entered.select("raceId"), "raceId", "left_semi") for name in ("results", "lap_times", "pit_stops")}
        rebuilt = master_table({**tables, **part}, ranks)
        replace_years(rebuilt, snapshot_path, years - {row.race_year for row in entered_years.collect()})
    _write_state(tables, state_path)
    return read_master(spark, snapshot_path, schema)
