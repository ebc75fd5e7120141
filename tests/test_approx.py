"""The sketch-based reports must stay within their promised error of the exact ones."""

import pytest
from pyspark.sql import functions as F

from helpers import sf_dir
from paddock import jobs
from paddock.functions.columns import decade, years_between
from paddock.plans import reports


@pytest.fixture(scope="module")
def master(spark):
    return jobs.master(spark, sf_dir("sf0.01")).cache()


def test_approx_drivers_by_decade(master):
    exact = {r.decade: r.driver_count for r in reports.drivers_by_decade(master).collect()}
    approx = {r.decade: r.driver_count for r in reports.approx_drivers_by_decade(master).collect()}
    assert set(exact) == set(approx)
    for d, n in exact.items():
        if n < 100:
            assert approx[d] == n
        else:
            assert abs(approx[d] - n) <= 0.05 * n


def _ranks_ok(values, got, p, n):
    ordered = sorted(values)
    assert got in ordered
    lo, hi = ordered.index(got) + 1, len(ordered) - ordered[::-1].index(got)
    target = p * n
    assert min(abs(lo - target), abs(hi - target)) <= max(0.01 * n, 1)


def test_approx_age_quartiles(master):
    ages = master.select(decade("race_year").alias("decade"),
                         years_between("dob", "race_date").alias("age")).where(F.col("age").isNotNull())
    by_decade = {}
    for r in ages.collect():
        by_decade.setdefault(r.decade, []).append(r.age)
    for r in reports.approx_age_quartiles_by_decade(master).collect():
        values = by_decade[r.decade]
        assert r.n == len(values)
        for p, got in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            _ranks_ok(values, got, p, len(values))


def test_approx_median_race_time(master):
    exact = {(r.name, r.race_year): r for r in reports.median_race_time(master).collect()}
    approx = {(r.name, r.race_year): r for r in reports.approx_median_race_time(master).collect()}
    assert set(exact) == set(approx)
    times = {}
    for r in master.select("name", "race_year", "f_time").where(F.col("f_time").isNotNull()).collect():
        times.setdefault((r.name, r.race_year), []).append(float(r.f_time))
    for key, row in approx.items():
        assert row.total_races == exact[key].total_races
        values = times.get(key, [])
        if not values:
            assert row.med_time is None
        else:
            _ranks_ok(values, row.med_time, 0.5, len(values))
