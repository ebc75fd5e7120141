import os

import pandas as pd
import pytest

from helpers import sf_dir
from paddock import jobs
from paddock.plans import quality, reports
from paddock.sources.archive import SchemaMismatch, read_csv_folder, read_csv_table, snake_case
from paddock.sources.schemas import RAW_SCHEMAS


def test_table_profile_matches_pandas(spark):
    data_dir = sf_dir("odd")
    got = {(r.table_name, r.column_name): r for r in quality.raw_table_profile(spark, data_dir).collect()}
    for name in RAW_SCHEMAS:
        frame = pd.read_parquet(os.path.join(data_dir, f"{name}.parquet"))
        for i, col in enumerate(frame.columns):
            r = got[(name, col)]
            assert (r.position, r.row_count, r.null_count) == (i + 1, len(frame), int(frame[col].isna().sum()))
    assert got[("lap_times", "loaded_at")].data_type == "timestamp_ntz"
    assert got[("results", "points")].data_type == "double"


def test_ingest_fails_on_missing_column_and_wrong_type(spark, scratch_dir):
    source = sf_dir("sf0.001")
    for name in RAW_SCHEMAS:
        df = spark.read.parquet(os.path.join(source, f"{name}.parquet"))
        if name == "drivers":
            df = df.drop("dob")
        df.write.parquet(os.path.join(scratch_dir, "missing", f"{name}.parquet"))
        if name == "results":
            df = df.withColumn("points", df["points"].cast("string"))
        elif name == "drivers":
            df = spark.read.parquet(os.path.join(source, f"{name}.parquet"))
        df.write.parquet(os.path.join(scratch_dir, "typed", f"{name}.parquet"))
    with pytest.raises(SchemaMismatch, match="dob"):
        quality.raw_ingest_validate(spark, os.path.join(scratch_dir, "missing"), os.path.join(scratch_dir, "o1"))
    with pytest.raises(SchemaMismatch, match="points"):
        quality.raw_ingest_validate(spark, os.path.join(scratch_dir, "typed"), os.path.join(scratch_dir, "o2"))


def test_ingest_rerun_replaces_output(spark, scratch_dir):
    data_dir = sf_dir("sf0.001")
    out = os.path.join(scratch_dir, "ingest")
    first = sorted(map(tuple, quality.raw_ingest_validate(spark, data_dir, out).collect()))
    second = sorted(map(tuple, quality.raw_ingest_validate(spark, data_dir, out).collect()))
    assert first == second
    laps = spark.read.parquet(os.path.join(out, "lap_times"))
    assert laps.count() == laps.select("raceId", "driverId", "lap").distinct().count()


def test_csv_reader_keeps_ragged_rows(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "csv")
    os.makedirs(folder)
    # A made-up export whose header ends in a comma, with CRLF line ends and an NA.
    with open(os.path.join(folder, "constructors.csv"), "w", newline="") as f:
        f.write("constructorId,constructorRef,name,nationality,url,\r\n"
                "1,alpha,Alpha,British,http://x/1\r\n2,beta,Beta,NA,http://x/2\r\n")
    with open(os.path.join(folder, "lapTimes.csv"), "w") as f:
        f.write("raceId,driverId,lap\n1,2,3\n")
    df = read_csv_table(spark, os.path.join(folder, "constructors.csv"), RAW_SCHEMAS["constructors"])
    assert df.columns == ["constructorId", "constructorRef", "name", "nationality", "url"]
    assert sorted(map(tuple, df.collect())) == [(1, "alpha", "Alpha", "British", "http://x/1"),
                                                (2, "beta", "Beta", None, "http://x/2")]
    tables = read_csv_folder(spark, folder)
    assert set(tables) == {"constructors", "lap_times"}
    assert snake_case("lapTimes.csv") == "lap_times"


def test_validation_report_has_every_rule(spark):
    got = {r.rule: r.bad_rows for r in jobs.raw_validation_report(spark, sf_dir("odd")).collect()}
    assert len(got) == 13 and all(v >= 0 for v in got.values())
    assert got["laps_repeated"] > 0 and got["drivers_null_dob"] > 0


def test_regional_counts_recode_and_dedupe(spark):
    counts = spark.createDataFrame([("A", 1.0, 2.0, "UK", 3), ("B", 1.0, 2.0, "Russia", 2), ("C", 0.0, 0.0, "X", 1)],
                                   "name string, lat double, lng double, country string, race_count long")
    countries = spark.createDataFrame([("United Kingdom",), ("United Kingdom",), ("Russia",), ("X",)], "country string")
    got = sorted(r.name for r in reports.regional_race_counts(counts, countries).collect())
    assert got == ["A", "C"]
