"""Snapshots are reused while the archive is unchanged and rebuilt when it changes."""

import os
import shutil

from helpers import assert_matches_sql, normalize, sf_dir
from paddock import jobs
from paddock.sqlcheck import reference_sql
from paddock.sources.archive import read_archive
from paddock.sources.schemas import RAW_SCHEMAS
from paddock.storage import input_signature


def test_master_snapshot_follows_the_archive(spark, scratch_dir):
    archive = os.path.join(scratch_dir, "archive")
    os.mkdir(archive)
    for name in RAW_SCHEMAS:
        shutil.copyfile(os.path.join(sf_dir("sf0.001"), f"{name}.parquet"), os.path.join(archive, f"{name}.parquet"))
    names = list(RAW_SCHEMAS)
    before = input_signature(spark, archive, names)
    assert input_signature(spark, archive, names) == before
    assert_matches_sql(jobs.master(spark, archive), archive, reference_sql("master_table"))
    # Replace the results with their first half: the signature and the snapshot change.
    results = spark.read.parquet(os.path.join(archive, "results.parquet"))
    half = results.orderBy("resultId").limit(results.count() // 2)
    half.write.parquet(os.path.join(scratch_dir, "results_half"))
    os.remove(os.path.join(archive, "results.parquet"))
    shutil.copytree(os.path.join(scratch_dir, "results_half"), os.path.join(archive, "results.parquet"))
    assert input_signature(spark, archive, names) != before
    assert_matches_sql(jobs.master(spark, archive), archive, reference_sql("master_table"))


def rows_of(df):
    return normalize([tuple(r) for r in df.collect()])


def test_refresh_rewrites_only_changed_years(spark, scratch_dir):
    from pyspark.sql import functions as F

    from paddock.plans import snapshots
    from paddock.plans.master import master_table

    tables = read_archive(spark, sf_dir("sf0.001"))
    races = tables["races"]
    latest = races.agg(F.max("year")).first()[0]
    held = races.where(F.col("year") == latest).select("raceId")
    # The earlier state lacks the latest season's results; the feeds are unchanged.
    earlier = dict(tables, results=tables["results"].join(held, "raceId", "left_anti"))
    snapshot, state = os.path.join(scratch_dir, "snapshot"), os.path.join(scratch_dir, "state")
    def files():
        return {(folder, name) for folder, _, names in os.walk(snapshot) for name in names if name.endswith(".parquet")}

    snapshots.start_snapshot(spark, earlier, snapshot, state)
    before = files()
    refreshed = snapshots.refresh_master(spark, tables, snapshot, state)
    assert rows_of(refreshed) == rows_of(master_table(tables))
    replaced = {os.path.basename(folder) for folder, _ in files() - before}
    assert f"race_year={latest}" in replaced and len(replaced) < len({folder for folder, _ in before})
    # A second refresh with nothing new writes no year.
    before = files()
    snapshots.refresh_master(spark, tables, snapshot, state)
    assert files() == before


def test_refresh_empties_a_year_that_lost_its_races(spark, scratch_dir):
    from pyspark.sql import functions as F

    from paddock.plans import snapshots
    from paddock.plans.master import master_table

    tables = read_archive(spark, sf_dir("sf0.001"))
    snapshot, state = os.path.join(scratch_dir, "snapshot"), os.path.join(scratch_dir, "state")
    snapshots.start_snapshot(spark, tables, snapshot, state)
    year = tables["races"].join(tables["results"], "raceId").agg(F.min("year")).first()[0]
    gone = tables["races"].where(F.col("year") == year).select("raceId")
    later = dict(tables, results=tables["results"].join(gone, "raceId", "left_anti"))
    refreshed = snapshots.refresh_master(spark, later, snapshot, state)
    assert rows_of(refreshed) == rows_of(master_table(later)) and refreshed.where(F.col("race_year") == year).isEmpty()


def test_refresh_takes_in_a_calendar_row_that_comes_after_its_results(spark, scratch_dir):
    from pyspark.sql import functions as F

    from paddock.plans import snapshots
    from paddock.plans.master import master_table

    tables = read_archive(spark, sf_dir("sf0.001"))
    races = tables["races"].join(tables["results"].select("raceId").distinct(), "raceId", "left_semi")
    shared = races.groupBy("date").count().where("count > 1").select("date")
    alone = races.join(shared, "date", "left_anti").agg(F.min("raceId")).first()[0]
    with_others = races.join(shared, "date", "left_semi").agg(F.min("raceId")).first()[0]
    for k, race in enumerate(r for r in (alone, with_others) if r is not None):
        snapshot, state = os.path.join(scratch_dir, f"snapshot{k}"), os.path.join(scratch_dir, f"state{k}")
        earlier = dict(tables, races=tables["races"].where(F.col("raceId") != race))
        snapshots.start_snapshot(spark, earlier, snapshot, state)
        assert rows_of(snapshots.refresh_master(spark, tables, snapshot, state)) == rows_of(master_table(tables))
