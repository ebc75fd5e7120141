"""Hand-made edge cases of the report and leaderboard queries."""

from paddock.plans import dashboard, reports


def test_excluded_constructor_is_removed_after_ranking(spark):
    # Decade 1960: podium counts 5 (A), 4 (Cooper-Climax), 3 (B), 2 (C).
    rows = ([("A", 1961, 1)] * 5 + [("Cooper-Climax", 1962, 2)] * 4 + [("B", 1963, 3)] * 3
            + [("C", 1964, 1)] * 2 + [(None, 1965, 9)])
    master = spark.createDataFrame(rows, "c_name string, race_year int, position int")
    got = {(r.c_name, r.decade): (r.decade_podium, r.total_podium)
           for r in reports.constructor_decade_podiums(master).collect()}
    assert got == {("A", 1960): (5, 5), ("B", 1960): (3, 3)}


def test_leaderboard_carries_totals_and_skips_empty_years(spark):
    # Leaders X and Y; Y misses 2001, which X races; nobody races 2003; Z is not a leader
    # at k = 2 but races 2004 alone, so 2004 is not a leaderboard year.
    rows = [("X", 2000, 1), ("Y", 2000, 1), ("X", 2001, 1), ("Y", 2002, 1), ("Y", 2002, 1),
            ("X", 2004, 0), ("Z", 2005, 1)]
    career = spark.createDataFrame(rows, "nationality string, race_year int, podium int")
    got = {(r.value, r.race_year): (r.podiums, r.cumulative_podiums)
           for r in dashboard.cumulative_leaderboard(career, "nationality", k=2).collect()}
    assert got == {
        ("X", 2000): (1, 1), ("X", 2001): (1, 2), ("X", 2002): (0, 2), ("X", 2004): (0, 2),
        ("Y", 2000): (1, 1), ("Y", 2001): (0, 1), ("Y", 2002): (2, 3), ("Y", 2004): (0, 3),
    }


def test_leaderboard_treats_null_as_a_value_and_cuts_ties(spark):
    rows = [(None, 2000, 1), (None, 2001, 1), ("A", 2000, 1), ("B", 2000, 1), ("C", 2000, 0)]
    career = spark.createDataFrame(rows, "c_name string, race_year int, podium int")
    got = {r.value for r in dashboard.cumulative_leaderboard(career, "c_name", k=2).collect()}
    # Null has 2 podiums; A and B tie on 1 and the binary order keeps A.
    assert got == {None, "A"}


def test_dimension_must_be_known(spark):
    import pytest
    career = spark.createDataFrame([("x",)], "drv_name string")
    with pytest.raises(ValueError):
        dashboard.dimension_values(career, "surname")
    with pytest.raises(ValueError):
        dashboard.head_to_head(career, 1, 5, 5)
