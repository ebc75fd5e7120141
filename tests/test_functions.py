import datetime as dt

import pytest
from pyspark.sql import functions as F

from paddock.functions import columns as C
from paddock.plans.dashboard import race_laps


def one_column(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def evaluate(spark, values, dtype, expr):
    df = one_column(spark, values, dtype)
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_strip_non_ascii_deletes_without_transliterating(spark):
    got = evaluate(spark, ["Jörg Núñez", "plain", None, "Dalnö Qüaor"], "string", C.strip_non_ascii)
    assert got == ["Jrg Nez", "plain", None, "Daln Qaor"]


def test_driver_label_writes_null_parts_as_na(spark):
    df = spark.createDataFrame([("Ána", "Ruiz "), (None, "X"), ("Y", None)], "forename string, surname string")
    got = [r[0] for r in df.select(C.driver_label()).collect()]
    assert got == ["na Ruiz ", "NA X", "Y NA"]


@pytest.mark.parametrize("num,den,text", [
    (117, 208, "56.2%"), (91, 308, "29.5%"), (62, 208, "29.8%"), (155, 308, "50.3%"),
    (106, 202, "52.5%"), (23, 80, "28.8%"), (49, 80, "61.2%"), (0, 5, "0.0%"), (5, 5, "100.0%"),
])
def test_format_percent_rounds_half_to_even(spark, num, den, text):
    df = spark.createDataFrame([(num, den)], "a long, b long")
    assert df.select(C.format_percent("a", "b")).first()[0] == text


def test_parse_dmy_accepts_only_real_day_month_year(spark):
    got = evaluate(spark, ["02/03/1931", "2/3/1931", "1961-04-12", "31/02/1970", "00/05/1960", None, "29/02/1960"],
                   "string", C.parse_dmy)
    assert got == [dt.date(1931, 3, 2), dt.date(1931, 3, 2), None, None, None, None, dt.date(1960, 2, 29)]


def test_lap_clock_reads_first_five_characters(spark):
    got = evaluate(spark, ["1:27.452", "10:02.1", None, "junk", ""], "string", C.lap_clock_millis)
    assert got == [87000, 602000, None, None, None]


def test_plain_decimal(spark):
    got = evaluate(spark, ["23.456", "16:44.718", "7", None, "abc", " 21.5 "], "string", C.plain_decimal)
    assert got == [23.456, None, 7.0, None, None, 21.5]


def test_millis_of_day_wraps(spark):
    got = evaluate(spark, [90_000, 86_400_000 + 5, None], "long", C.millis_of_day)
    assert got == [90_000, 5, None]


def test_years_between_is_calendar_aware(spark):
    df = spark.createDataFrame([
        (dt.date(1985, 1, 7), dt.date(2008, 3, 16)),
        (dt.date(1960, 2, 29), dt.date(1961, 3, 1)),   # anniversary on 1 March in a common year
        (dt.date(1960, 2, 29), dt.date(1961, 2, 28)),
        (dt.date(1990, 6, 1), dt.date(1990, 6, 1)),
        (None, dt.date(2000, 1, 1)),
    ], "s date, e date")
    got = [r[0] for r in df.select(C.years_between("s", "e")).collect()]
    assert got[0] == pytest.approx(23 + 69 / 366)
    assert got[1] == pytest.approx(1.0)
    assert got[2] == pytest.approx(365 / 366)
    assert got[3] == 0.0
    assert got[4] is None


def test_decade_and_age_band_bounds(spark):
    assert evaluate(spark, [1949, 1950, 1959, 1960, 2019, 2020, None], "int", C.decade) == \
        [None, 1950, 1950, 1960, 2010, None, None]
    assert evaluate(spark, [15.0, 15.01, 20.0, 20.3, 60.0, 60.5, None], "double", C.age_band) == \
        [None, "16-20", "16-20", "21-25", "56-60", None, None]


def test_repair_mojibake_matches_python_codec(spark):
    def python_repair(s):
        if s is None:
            return None
        try:
            fixed = s.encode("cp1252").decode("utf-8")
        except (UnicodeEncodeError, UnicodeDecodeError):
            return s
        return fixed
    words = ["Vérgar", "Kraków", "São Paulo", "Nürburg", "Österreich", "Šiauliai", "Dalnö", "ß-straße"]
    broken = [w.encode("utf-8").decode("cp1252", errors="ignore") for w in words]
    samples = broken + words + ["ASCII only", "", None, "Ã", "€uro", "\u0081odd"]
    got = evaluate(spark, samples, "string", C.repair_mojibake)
    assert got == [python_repair(s) for s in samples]


def test_round_hundredths_half_to_even_on_milliseconds(spark):
    got = evaluate(spark, [90_125, 90_135, -1_005, 0, None], "long", C.round_hundredths)
    assert got == [90.12, 90.14, -1.0, 0.0, None]


def test_format_clock_wraps_and_pads(spark):
    got = evaluate(spark, [4_673_754, 86_400_000 + 61_001, None], "long", C.format_clock)
    assert got == ["01:17:53", "00:01:01", None]
    got = evaluate(spark, [87_452], "long", lambda c: C.format_clock(c, with_millis=True))
    assert got == ["00:01:27.452"]


def test_patch_cells_overwrites_only_given_cells(spark):
    from paddock.operators.patches import patch_cells
    circuits = spark.createDataFrame([(1, "Old A", "Loc A"), (2, "Old B", "Loc B"), (3, "C", "Loc C")],
                                     "circuitId long, name string, location string")
    fixes = spark.createDataFrame([(1, "New A", None), (2, None, "New Loc B")],
                                  "circuitId long, name string, location string")
    got = sorted(map(tuple, patch_cells(circuits, "circuitId", fixes).collect()))
    assert got == [(1, "New A", "Loc A"), (2, "Old B", "New Loc B"), (3, "C", "Loc C")]


def test_full_clock_reads_hours_and_rejects_other_text(spark):
    from paddock.functions.columns import full_clock_millis

    given = {"1:27.452": 87452, "1:02:03.004": 3723004, "27.452": None, "1:27": None, "x1:27.452": None, None: None}
    df = spark.createDataFrame([(c,) for c in given], "c string")
    assert {r.c: r.ms for r in df.select("c", full_clock_millis("c").alias("ms")).collect()} == given


def test_dates_given_as_text_never_fail(spark):
    got = evaluate(spark, ["1961-04-12", "1961-4-2", "12/04/1961", "1961-02-30", "soon", "", None], "string", C.parse_ymd)
    assert got == [dt.date(1961, 4, 12), dt.date(1961, 4, 2), None, None, None, None, None]
    laps = spark.sql("select 'Monza' race_location, date'1999-09-12' race_date")
    assert [race_laps(laps, "Monza", day).count() for day in (dt.date(1999, 9, 12), "1999-09-12", "12 Sept")] == [1, 1, 0]


def test_time_of_day(spark):
    got = evaluate(spark, ["00:00:01", "23:59:59", "24:00:00", "1:02:03", "12:60:00", None], "string", C.clock_of_day_millis)
    assert got == [1000, 86_399_000, None, None, None, None]
