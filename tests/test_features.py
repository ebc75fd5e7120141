"""Point-in-time features: no leakage from later races, and the odd cases of the history."""

import datetime as dt

from pyspark.sql import functions as F

from helpers import sf_dir
from paddock import jobs
from paddock.plans import features

COLUMNS = ("raceId long, driverId long, race_d_rank int, race_date date, grid int, "
           "positionOrder int, points double, forename string, surname string, dob date")


def row(race, driver, rank, grid, pos, points=1.0):
    return (race, driver, rank, dt.date(1990, 1, 1) + dt.timedelta(days=7 * rank), grid, pos, points,
            "F", "S", dt.date(1960, 5, 5))


def test_changing_later_races_never_changes_a_row(spark):
    master = jobs.master(spark, sf_dir("sf0.01")).cache()
    t = master.agg(F.expr("percentile_disc(0.6) within group (order by race_d_rank)")).first()[0]
    full = features.asof_features(master, t, t)
    # Drop every later race and perturb the points of later rows that remain nowhere.
    truncated = features.asof_features(master.where(F.col("race_d_rank") <= t), t, t)
    assert sorted(map(tuple, full.collect())) == sorted(map(tuple, truncated.collect()))


def test_debutant_and_grid_zero_are_not_scored(spark):
    rows = [row(1, 7, 1, 3, 1), row(2, 7, 2, 0, 2), row(2, 8, 2, 4, 1), row(3, 7, 3, 2, 5)]
    got = {(r.raceId, r.driverId) for r in
           features.asof_features(spark.createDataFrame(rows, COLUMNS), 1, 3).collect()}
    # Race 1: no history; race 2: driver 7 started from the pit lane, driver 8 debuts.
    assert got == {(3, 7)}


def test_rows_of_the_target_date_stay_out_of_history(spark):
    # Driver 7 has two rows in target race 3 (a second car); neither is history.
    rows = [row(1, 7, 1, 3, 1), row(2, 7, 2, 4, 4), row(3, 7, 3, 2, 5), row(3, 7, 3, 6, 9)]
    got = features.asof_features(spark.createDataFrame(rows, COLUMNS), 3, 3).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.nr_grid, r.nr_podium, r.total_podium) == (6, 0, 1)
    assert r.med_position == 2.5 and r.total_points == 2.0 and r.podium_perc == 0.5


def test_results_without_a_race_are_no_history(spark):
    undated = (99, 7, None, None, 1, 1, 50.0, "F", "S", dt.date(1960, 5, 5))
    rows = [undated, row(1, 8, 1, 2, 2), row(2, 7, 2, 3, 1), row(2, 8, 2, 4, 3), (99, 8, *undated[2:])]
    with_undated = features.asof_features(spark.createDataFrame(rows, COLUMNS), 2, 2).collect()
    without = features.asof_features(spark.createDataFrame(rows[1:4], COLUMNS), 2, 2).collect()
    assert [r.driverId for r in with_undated] == [8] and with_undated == without
