"""Partitions that hold a bounded number of rows, however large the table is."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows of a partition, on average.  A lap takes up to 600 bytes in the aggregates, sorts and windows of one task.
ROWS = 1_000_000

#: Rows of a task in steps over results, which hold them in several sorts and windows at once.
RESULTS = 250_000


def partition_count(df: DataFrame) -> int:
    """Partitions for as many rows as `df` has.  For a table read from Parquet files, only their footers are read."""
    needed = -(-df.count() // ROWS)
    return max(needed, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))) if needed > 1 else 1


def task_count(results: DataFrame) -> int:
    """Tasks for steps over as many rows as `results` has: a single one, or at least one for each core.

    Every sort and window of a task takes a page of memory first, so more tasks than needed cost time.
    """
    needed = -(-results.count() // RESULTS)
    return max(needed, results.sparkSession.sparkContext.defaultParallelism) if needed > 1 else 1


def spread(df: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """`df` hash-partitioned by `keys` for so many tasks.  What fits in a single task is left to the planner."""
    return df.repartition(tasks, *keys) if tasks > 1 else df


def partition_by(df: DataFrame, *keys: str, sized_by: DataFrame | None = None) -> DataFrame:
    """`df` hash-partitioned by `keys`, for keys that hold few rows each.  `sized_by` is a larger table that it is joined to.

    Adaptive execution merges partitions by their compressed size, in which a lap takes some 12 bytes, so tasks
    would get more rows the larger the table is.  It leaves partitions alone whose number is given.
    """
    count = partition_count(df if sized_by is None else sized_by)
    return df.repartition(count, *keys) if count > 1 else df.repartition(*keys)


def range_partition_by(df: DataFrame, *keys: str, sized_by: DataFrame | None = None) -> DataFrame:
    """`df` partitioned into ranges of `keys`, as many as the rows of `sized_by` need.  See `partition_by`."""
    count = partition_count(sized_by) if sized_by is not None else 1
    return df.repartitionByRange(count, *keys) if count > 1 else df.repartitionByRange(*keys)
