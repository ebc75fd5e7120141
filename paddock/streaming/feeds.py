"""Streaming ingestion of the lap-time and pit-stop feeds.

A feed is read with Structured Streaming's file source.  Every micro-batch is written as it came to a folder of its own in
a Parquet table partitioned by `batch_id`, and reading takes the latest row of each key.  A batch that is replayed after
a stop replaces only its own folder, so nothing is lost or doubled wherever the stop fell, and rows that arrive
years late count like any other row.

Derived tables (fastest laps, pit-stop summaries) work alike: a batch writes the new rows of the races that it
touched, and reading takes the rows of the last batch that touched a race.  Within a batch, rows are partitioned into
buckets of races, so that the history of a few races is found without reading that of all.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from paddock.operators.dedupe import latest_rows
from paddock.operators.partitions import partition_by
from paddock.storage import exists

#: Buckets of races in each batch.
BUCKETS = 64
_PLACE = [StructField("batch_id", LongType()), StructField("bucket", IntegerType())]


def feed_path(data_dir: str, name: str) -> str:
    """Stream source path of a feed table; a glob, so a single-file table streams too."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def read_feed(spark: SparkSession, data_dir: str, name: str, schema: StructType,
              files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(feed_path(data_dir, name))


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Writes the rows of a batch, in place of those that an earlier attempt at it may have left."""
    bucketed = df.withColumn("bucket", F.pmod(F.xxhash64("raceId"), F.lit(BUCKETS)).cast("int"))
    # Ranges split a large bucket over several tasks, and give a task few buckets to write.
    (bucketed.repartitionByRange("bucket", "raceId").write.mode("overwrite").partitionBy("bucket")
     .parquet(f"{path}/batch_id={batch_id}"))


def _read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    stored = StructType([*schema.fields, *_PLACE])
    return spark.read.schema(stored).parquet(path) if exists(spark, path) else spark.createDataFrame([], stored)


def read_current(spark: SparkSession, path: str, keys: list[str], schema: StructType,
                 touched_by: int | None = None) -> DataFrame:
    """The latest row of each key of a feed; with `touched_by`, only for the races of that batch.

    Rows are shuffled by race as they are stored: rows with the aggregates of `latest_rows` are almost twice as large,
    and a feed repeats few rows that could be combined before.
    """
    rows = _read_batches(spark, path, schema)
    if touched_by is not None:
        races = rows.where(F.col("batch_id") == touched_by).select("bucket", "raceId").distinct()
        buckets = [row.bucket for row in races.select("bucket").distinct().collect()]
        # Broadcast, as a join that shuffles would bring partitions of its own, which grow with the feed.
        rows = rows.where(F.col("bucket").isin(buckets)).join(F.broadcast(races.select("raceId")), "raceId", "left_semi")
    values = [c for c in schema.fieldNames() if c not in keys and c != "loaded_at"]
    return latest_rows(partition_by(rows, "raceId"), keys, "loaded_at", values).select(*schema.fieldNames())


def read_derived(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A derived table: for each race, the rows of the last batch that touched it."""
    last = F.max("batch_id").over(Window.partitionBy("raceId"))
    rows = _read_batches(spark, path, schema).withColumn("last", last)
    return rows.where(F.col("batch_id") == F.col("last")).select(*schema.fieldNames())


def run_feed(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Run a feed to the end of its available input, resuming from `checkpoint`."""
    query = (stream.writeStream.foreachBatch(handle)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
