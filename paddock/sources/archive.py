"""Readers for the raw race archive and the CSV exports it comes from.

The archive is one Parquet table per name under a folder.  `read_table` reads a
table with its declared schema, after comparing it with the stored one.  `read_csv_table` and
`read_csv_folder` load CSV exports (header row, `NA` as null, ragged rows kept).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paddock.sources.schemas import RAW_SCHEMAS

#: Tables that the timing system delivers row by row.
FEEDS = ("lap_times", "pit_stops")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema; a missing or mistyped column is an error.

    Only file footers are read for the check, and extra stored columns are ignored.
    """
    path = table_path(data_dir, name)
    check_schema(spark.read.parquet(path).schema, RAW_SCHEMAS[name], name)
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(path)


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def check_schema(stored: StructType, declared: StructType, name: str) -> None:
    stored_types = {f.name: f.dataType for f in stored.fields}
    for field in declared.fields:
        if field.name not in stored_types:
            raise SchemaMismatch(f"{name}: missing column {field.name!r}")
        if stored_types[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{name}: column {field.name!r} is {stored_types[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )


def read_archive(spark: SparkSession, data_dir: str, names=None) -> dict[str, DataFrame]:
    """All (or the named) raw tables, keyed by table name."""
    return {n: read_table(spark, data_dir, n) for n in (names or RAW_SCHEMAS)}


def snake_case(name: str) -> str:
    """File stem to table name: `lapTimes.csv` -> `lap_times`."""
    stem = re.sub(r"\.[^.]*$", "", name.rsplit("/", 1)[-1])
    return re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", stem).lower()


def csv_files(spark: SparkSession, folder: str) -> dict[str, str]:
    """Paths of the CSV files of a folder, keyed by table name.  A file may also be a folder of part files."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    paths = [status.getPath().toString() for status in fs.listStatus(hadoop_path)]
    return {snake_case(path): path for path in paths if path.lower().endswith(".csv")}


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """A CSV export as text: empty fields and `NA`, quoted or not, are null, and all other values stay as they are.

    Rows shorter than the header are kept (their missing fields are null), and header fields without a
    name, such as a trailing comma, are dropped.  The feeds, by far the largest files, hold no free text, so
    they are read in splits; in other files a quoted value may hold line breaks.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", snake_case(path) not in FEEDS)
    texts = reader.csv(path)
    return texts.select(*[
        F.when(~F.col(f"`{c}`").isin("", "NA"), F.col(f"`{c}`")).alias(c)
        for c in texts.columns if not re.fullmatch(r"_c\d+", c)])


def typed_columns(texts: DataFrame, schema: StructType, name: str) -> tuple[list[Column], list[Column]]:
    """For each declared column: its typed values, and a count of the texts that do not fit its type.

    Headers match whatever their case and order.  A missing column is an error.
    """
    found = {c.lower(): F.col(f"`{c}`") for c in texts.columns}
    for field in schema.fields:
        if field.name.lower() not in found:
            raise SchemaMismatch(f"{name}: missing column {field.name!r}")
    texts_and_values = [(f.name, found[f.name.lower()], found[f.name.lower()].try_cast(f.dataType)) for f in schema.fields]
    return ([value.alias(column) for column, _, value in texts_and_values],
            [F.count_if(text.isNotNull() & value.isNull()).alias(column) for column, text, value in texts_and_values])


def read_csv_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A CSV export with those columns of `schema` that it has, or else with its text; see `read_csv_text`."""
    texts = read_csv_text(spark, path)
    if schema is None:
        return texts
    header = {c.lower() for c in texts.columns}
    present = StructType([f for f in schema.fields if f.name.lower() in header])
    return texts.select(*typed_columns(texts, present, snake_case(path))[0])


def read_csv_folder(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Every CSV file of a folder as a table named in snake case, also registered as a temporary view.

    Known archive tables get their declared types; other files keep their text.
    """
    tables = {name: read_csv_table(spark, path, RAW_SCHEMAS.get(name)) for name, path in csv_files(spark, folder).items()}
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return tables
