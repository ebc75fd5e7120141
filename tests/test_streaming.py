"""Streaming feeds: results must not depend on batch split, arrival order or restarts."""

import datetime as dt
import os
import re

import pytest

from paddock.operators.dedupe import latest_rows
from paddock.sources.schemas import LAP_TIMES, PIT_STOPS
from paddock.streaming import live

T = dt.datetime


def lap(race, driver, n, ms, loaded):
    return (race, driver, n, 1, f"{ms // 60000}:{ms % 60000 / 1000:06.3f}", ms, loaded)


# Made-up feed deliveries for the test: first delivery, copies, a correction that
# slows the fastest lap of race 10, and a stale re-delivery that must not win.
FIRST = [lap(10, 1, 1, 90_000, T(2011, 3, 27, 18)), lap(10, 1, 2, 85_000, T(2011, 3, 27, 18)),
         lap(10, 2, 1, 88_000, T(2011, 3, 27, 18)), lap(10, 2, 2, 86_000, T(2011, 3, 27, 18))]
SECOND = [lap(10, 1, 2, 85_000, T(2011, 3, 27, 18)),           # exact copy
          lap(11, 3, 1, 70_000, T(1999, 1, 1)),                 # an old race arriving late
          lap(11, 4, 1, 70_000, T(1999, 1, 1))]                 # tie for race 11's fastest lap
THIRD = [lap(10, 1, 2, 99_000, T(2011, 3, 28, 9)),              # correction: slower
         lap(10, 2, 2, 84_000, T(2011, 3, 20))]                 # stale: loaded earlier, ignored


def write_part(spark, folder, rows, schema, index):
    path = os.path.join(folder, f"part-{index}")
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(path)
    return path


def feed_folder(base, name):
    folder = os.path.join(base, "archive", f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    return folder


def move_parts(spark, folder, rows_list, schema, start):
    # Each delivery lands as its own file directly inside the table folder.
    for i, rows in enumerate(rows_list, start):
        tmp = write_part(spark, folder + "-staging", rows, schema, i)
        for f in os.listdir(tmp):
            if f.endswith(".parquet"):
                os.rename(os.path.join(tmp, f), os.path.join(folder, f"delivery-{i}.parquet"))


def expected_latest(spark, rows):
    df = spark.createDataFrame(rows, LAP_TIMES)
    return sorted(tuple(r) for r in latest_rows(df, ["raceId", "driverId", "lap"], "loaded_at",
                                                  ["position", "time", "milliseconds"])
                  .select(*LAP_TIMES.fieldNames()).collect())


def test_lap_upsert_survives_restart_and_any_batch_split(spark, scratch_dir):
    folder = feed_folder(scratch_dir, "lap_times")
    archive = os.path.dirname(folder)
    out = os.path.join(scratch_dir, "out")
    move_parts(spark, folder, [FIRST, SECOND], LAP_TIMES, 0)
    first = live.lap_feed_upsert(spark, archive, out, files_per_batch=1)
    assert sorted(map(tuple, first.collect())) == expected_latest(spark, FIRST + SECOND)
    move_parts(spark, folder, [THIRD], LAP_TIMES, 2)
    resumed = live.lap_feed_upsert(spark, archive, out, files_per_batch=1)
    everything = expected_latest(spark, FIRST + SECOND + THIRD)
    assert sorted(map(tuple, resumed.collect())) == everything
    # A rerun with nothing new changes nothing; a fresh run in one batch agrees.
    again = live.lap_feed_upsert(spark, archive, out)
    assert sorted(map(tuple, again.collect())) == everything
    single = live.lap_feed_upsert(spark, archive, os.path.join(scratch_dir, "out-single"))
    assert sorted(map(tuple, single.collect())) == everything


def test_fastest_lap_follows_corrections(spark, scratch_dir):
    folder = feed_folder(scratch_dir, "lap_times")
    archive = os.path.dirname(folder)
    out = os.path.join(scratch_dir, "out")
    move_parts(spark, folder, [FIRST, SECOND], LAP_TIMES, 0)
    got = {tuple(r) for r in live.live_fastest_lap_stream(spark, archive, out, files_per_batch=1).collect()}
    assert got == {(10, 1, 2, 85_000), (11, 3, 1, 70_000), (11, 4, 1, 70_000)}
    move_parts(spark, folder, [THIRD], LAP_TIMES, 2)
    got = {tuple(r) for r in live.live_fastest_lap_stream(spark, archive, out, files_per_batch=1).collect()}
    assert got == {(10, 2, 2, 86_000), (11, 3, 1, 70_000), (11, 4, 1, 70_000)}


def test_pit_summary_stream_ignores_copies(spark, scratch_dir):
    folder = feed_folder(scratch_dir, "pit_stops")
    archive = os.path.dirname(folder)
    t = T(2012, 5, 5, 15)
    stops = [(20, 1, 1, 10, "14:00:00", "20.000", 20_000, t), (20, 1, 2, 30, "14:40:00", "16:44.718", 1_004_718, t),
             (20, 1, 3, 50, "15:10:00", "22.000", 22_000, t)]
    move_parts(spark, folder, [stops, stops[:1]], PIT_STOPS, 0)
    got = live.live_pit_summary_stream(spark, archive, os.path.join(scratch_dir, "out"), files_per_batch=1)
    r = got.first()
    assert (r.raceId, r.driverId, r.total_stops, r.stop_count, r.total_p_duration, r.avg_p_duration) == \
        (20, 1, 6, 3, None, 21.0)


def test_live_head_to_head_recomputes_later_totals(spark, scratch_dir):
    folder = feed_folder(scratch_dir, "lap_times")
    archive = os.path.dirname(folder)
    out = os.path.join(scratch_dir, "out")
    move_parts(spark, folder, [FIRST, SECOND], LAP_TIMES, 0)
    got = {r.lap: r for r in live.live_head_to_head_stream(spark, archive, out, 10, 1, 2, files_per_batch=1).collect()}
    assert got[2].total_diff == -1.0
    move_parts(spark, folder, [THIRD], LAP_TIMES, 2)
    got = {r.lap: r for r in live.live_head_to_head_stream(spark, archive, out, 10, 1, 2, files_per_batch=1).collect()}
    assert (got[1].lap_diff, got[2].lap_diff, got[2].d1_total, got[2].total_diff) == (-2.0, -13.0, 189.0, -15.0)


@pytest.mark.parametrize("failing", ["laps", "fastest"])
@pytest.mark.parametrize("after", [False, True])
def test_a_stop_at_any_step_doubles_nothing(spark, scratch_dir, monkeypatch, failing, after):
    folder = feed_folder(scratch_dir, "lap_times")
    archive = os.path.dirname(folder)
    out = os.path.join(scratch_dir, "out")
    many = [lap(race, driver, 1, 90_000 + driver, T(2011, 1, 1)) for race in range(100, 180) for driver in (1, 2)]
    move_parts(spark, folder, [FIRST + many], LAP_TIMES, 0)
    live.live_fastest_lap_stream(spark, archive, out)
    move_parts(spark, folder, [SECOND + THIRD + many], LAP_TIMES, 1)
    write = live.write_batch

    def stops(df, path, batch_id):
        if after or not path.endswith(failing):
            write(df, path, batch_id)
        if path.endswith(failing):
            raise RuntimeError("stopped")

    monkeypatch.setattr(live, "write_batch", stops)
    with pytest.raises(Exception, match="stopped"):
        live.live_fastest_lap_stream(spark, archive, out)
    monkeypatch.setattr(live, "write_batch", write)
    got = sorted(map(tuple, live.live_fastest_lap_stream(spark, archive, out).collect()))
    assert got == [(10, 2, 2, 86_000), (11, 3, 1, 70_000), (11, 4, 1, 70_000)] + [(r, 1, 1, 90_001) for r in range(100, 180)]


def test_a_table_without_rows_yet(spark, scratch_dir):
    folder = feed_folder(scratch_dir, "lap_times")
    archive = os.path.dirname(folder)
    out = os.path.join(scratch_dir, "out")
    move_parts(spark, folder, [SECOND[1:]], LAP_TIMES, 0)
    assert live.live_head_to_head_stream(spark, archive, out, 10, 1, 2).count() == 0  # none of the race's laps yet
    move_parts(spark, folder, [FIRST], LAP_TIMES, 1)
    assert live.live_head_to_head_stream(spark, archive, out, 10, 1, 2).count() == 2


def test_a_batch_reads_the_history_of_its_own_races_only(spark, scratch_dir):
    from paddock.streaming.feeds import read_current, write_batch

    path = os.path.join(scratch_dir, "laps")
    many = spark.createDataFrame([lap(race, 1, 1, 90_000, T(2011, 1, 1)) for race in range(200)], LAP_TIMES)
    write_batch(many, path, 0)
    write_batch(spark.createDataFrame(FIRST[:1], LAP_TIMES), path, 1)
    touched = read_current(spark, path, live.LAP_KEYS, LAP_TIMES, touched_by=1)
    assert {row.raceId for row in touched.collect()} == {10}
    plan = touched._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*bucket#", plan), plan
