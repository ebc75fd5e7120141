"""Where jobs keep the tables, models and stream checkpoints they write.

Outputs live under the shared folder the cluster names in `spark.checkpoint.dir`,
so every executor sees them and they survive a lost executor.  A folder is only
created under that setting when a local (single-machine) session has none.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import lru_cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from paddock.operators.partitions import range_partition_by

#: The most of a file that one task reads while a snapshot is written: some three million laps.
SPLIT = "16m"


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="paddock-")
        spark.conf.set("spark.checkpoint.dir", root)
        return root
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def input_key(path: str) -> str:
    """A short stable key for an input folder, so outputs of different inputs stay apart."""
    absolute = path if "://" in path else os.path.abspath(path)
    return hashlib.sha1(absolute.encode()).hexdigest()[:12]


def output_path(spark: SparkSession, job: str, data_dir: str, *parts: str) -> str:
    return "/".join([shared_root(spark), "paddock", job, input_key(data_dir), *parts])


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Let each task read at most `SPLIT` of a file, for tables written inside this block.

    From 201 partitions on, a task sorts all rows that it read in memory before it shuffles them, and spills what does not
    fit.  A lap takes some 6 bytes in a file and 90 there, so splits of the usual size would need 2 GB and more.
    """
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name, None)
    spark.conf.set(name, SPLIT)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at `path` with `df` and return the table as read back.

    The overwrite commits atomically per job, so a rerun after a stop replaces a
    partial table with the full content.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    spark = df.sparkSession
    return spark.read.parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise `df` in the shared checkpoint folder and continue from there."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/rdd-checkpoints")
    return df.checkpoint(eager=True)


@lru_cache(maxsize=1)
def code_version() -> str:
    """Hash of the library's own source, so snapshots built by older code are never reused."""
    digest = hashlib.sha1()
    root = Path(__file__).resolve().parent
    for path in sorted(root.rglob("*.py")):
        digest.update(str(path.relative_to(root)).encode())
        digest.update(path.read_bytes())
    return digest.hexdigest()[:12]


def input_signature(spark: SparkSession, data_dir: str, names) -> str:
    """Fingerprint of the named input tables: every file's path, size and modification time.

    Only file metadata is listed (no data is read).  Combined with the code version,
    it names a snapshot folder: a changed archive or changed code builds a new one.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    digest = hashlib.sha1(code_version().encode())
    for name in sorted(names):
        path = jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(conf)
        files = fs.listFiles(path, True)
        entries = []
        while files.hasNext():
            status = files.next()
            entries.append(f"{status.getPath().toString()}|{status.getLen()}|{status.getModificationTime()}")
        for entry in sorted(entries):
            digest.update(entry.encode())
    return digest.hexdigest()[:16]


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def reuse_or_write(spark: SparkSession, build: Callable[[], DataFrame], path: str, partition_by: str | None = None,
                   cluster_by: list[str] | None = None, sized_by: Callable[[], DataFrame] | None = None) -> DataFrame:
    """The table at `path` if a completed write is there, else write what `build` returns there first.

    Meant for paths named by an input signature, whose content is fixed once written.  `partition_by` names a column of
    whole numbers.  `cluster_by` range-partitions and sorts the rows first, so filters on those columns skip whole
    files and row groups through their min/max statistics.  `sized_by` gives a table with about as many rows, which is cheap
    to count and sets the number of those ranges.
    """
    if not exists(spark, f"{path}/_SUCCESS"):
        df = build()
        if cluster_by:
            df = range_partition_by(df, *cluster_by, sized_by=sized_by and sized_by()).sortWithinPartitions(*cluster_by)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        with small_splits(spark):
            writer.parquet(path)
    stored = spark.read.parquet(path)
    return stored.withColumn(partition_by, stored[partition_by].cast("int")) if partition_by else stored
