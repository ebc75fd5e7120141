"""Properties: results do not depend on partitioning, and ages follow the calendar."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from helpers import normalize, sf_dir
from paddock.functions.columns import years_between
from paddock.plans.master import master_table
from paddock.sources.archive import read_archive


def test_master_does_not_depend_on_partitioning(spark):
    tables = read_archive(spark, sf_dir("odd"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = normalize([tuple(r) for r in master_table(tables).collect()])
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = normalize([tuple(r) for r in master_table(tables).collect()])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


def _anniversary(start: dt.date, years: int) -> dt.date:
    year = start.year + years
    try:
        return start.replace(year=year)
    except ValueError:
        return dt.date(year, 3, 1)


def reference_years(start: dt.date, end: dt.date) -> float:
    whole = end.year - start.year
    if _anniversary(start, whole) > end:
        whole -= 1
    last, nxt = _anniversary(start, whole), _anniversary(start, whole + 1)
    return whole + (end - last).days / (nxt - last).days


dates = st.dates(min_value=dt.date(1890, 1, 1), max_value=dt.date(2030, 12, 31))
leap_days = st.sampled_from([dt.date(1896, 2, 29), dt.date(1904, 2, 29), dt.date(1960, 2, 29),
                             dt.date(2000, 2, 29)])


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.one_of(dates, leap_days), dates), min_size=20, max_size=60))
def test_years_between_matches_the_calendar(spark, pairs):
    pairs = [(a, b) if a <= b else (b, a) for a, b in pairs]
    df = spark.createDataFrame(pairs, "s date, e date")
    got = [r[0] for r in df.select(years_between("s", "e")).collect()]
    expected = [reference_years(a, b) for a, b in pairs]
    assert all(abs(g - e) < 1e-12 for g, e in zip(got, expected))
