"""Circuit corrections, CSV loading and standings on small rows with known answers."""

import logging
import os

import pytest

from paddock.operators.ranking import string_positions
from paddock.plans.corrections import CORRECTION_SCHEMA, correct_circuits, unmatched_corrections
from paddock.plans.standings import championship_standings


def _circuits(spark):
    return spark.createDataFrame([(1, "A", "x"), (2, None, "y")], "circuitId bigint, name string, location string")


def test_corrections_replace_only_their_field(spark):
    fixes = spark.createDataFrame([(2, "name", " É "), (2, "name", " É "), (1, "location", "z"), (9, "name", "?")],
                                  CORRECTION_SCHEMA)
    got = sorted(map(tuple, correct_circuits(_circuits(spark), fixes).collect()))
    assert got == [(1, "A", "z"), (2, " É ", "y")]
    assert [r.circuitId for r in unmatched_corrections(_circuits(spark), fixes).collect()] == [9]


@pytest.mark.parametrize("rows", [[(1, "name", "a"), (1, "name", "b")], [(1, "country", "a")], [(1, "name", None)]])
def test_contradicting_and_unknown_corrections_fail(spark, rows):
    with pytest.raises(ValueError):
        correct_circuits(_circuits(spark), spark.createDataFrame(rows, CORRECTION_SCHEMA))


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as f:
        f.write(text)


def test_standings_keep_absent_drivers_and_share_full_ties(spark):
    races = spark.sql("SELECT * FROM VALUES (1L, 2000, DATE'2000-03-01'), (2L, 2000, DATE'2000-04-01') t(raceId, year, date)")
    results = spark.createDataFrame([(1, 7, 3, 10.0, 1), (1, 8, 3, 6.0, 2), (2, 8, 3, 4.0, None), (2, 9, 4, 10.0, 1)],
                                    "raceId long, driverId long, constructorId long, points double, position int")
    got = {(r.race_date.month, r.id): (r.points, r.wins, r.position)
           for r in championship_standings(results, races).where("kind = 'driver'").collect()}
    assert got == {(3, 7): (10.0, 1, 1), (3, 8): (6.0, 0, 2), (4, 7): (10.0, 1, 1), (4, 8): (10.0, 0, 3), (4, 9): (10.0, 1, 1)}


def test_positions_of_strings_with_one_initial(spark):
    df = spark.range(500).selectExpr("concat('B', lpad(id, 4, '0')) AS v").repartition(7)
    assert {r.v: r.position for r in string_positions(df, "v").collect()} == {f"B{k:04}": k + 1 for k in range(500)}
