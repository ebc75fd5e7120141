import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from paddock.operators.aggregates import box_stats, count_distinct_values, running_sum_strict, strict_sum
from paddock.operators.dedupe import latest_rows
from paddock.operators.ranking import (
    date_dense_rank,
    string_positions,
    top_k_distinct,
    top_k_distinct_per_group,
    top_k_with_ties,
)
from paddock.plans.dashboard import constructor_mix

VALUES = [9, 9, 8, 8, 7, 6]


def values_df(spark, values=VALUES):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v long")


def test_top_k_variants_treat_ties_differently(spark):
    df = values_df(spark)
    assert df.orderBy(F.desc("v"), "id").limit(3).count() == 3
    assert top_k_with_ties(df, "v", 3).count() == 4
    assert top_k_distinct(df, "v", 3).count() == 5


def test_top_k_keeps_everything_when_fewer_values(spark):
    df = values_df(spark, [5, 4])
    assert top_k_with_ties(df, "v", 3).count() == 2
    assert top_k_distinct(df, "v", 3).count() == 2


def test_top_k_distinct_per_group_counts_zero(spark):
    df = spark.createDataFrame([("a", 0), ("a", 0), ("a", 5), ("b", 1), ("b", None)], "g string, v long")
    got = sorted((r.g, r.v) for r in top_k_distinct_per_group(df, ["g"], "v", 2).collect())
    assert got == [("a", 0), ("a", 0), ("a", 5), ("b", 1)]


def test_running_sum_is_null_from_first_null(spark):
    df = spark.createDataFrame([(1, 1), (2, None), (3, 4)], "lap int, t long")
    got = df.select("lap", running_sum_strict(F.col("t"), [], [F.col("lap")]).alias("s")).orderBy("lap")
    assert [r.s for r in got.collect()] == [1, None, None]


def test_strict_sum_nulls(spark):
    df = spark.createDataFrame([("a", 20.0), ("a", None), ("a", 22.0), ("b", 1.0)], "k string, d double")
    got = dict(df.groupBy("k").agg(strict_sum("d").alias("s")).collect())
    assert got == {"a": None, "b": 1.0}


def test_box_stats_interpolates_and_finds_whiskers(spark):
    df = spark.createDataFrame([("g", 1.0), ("g", 3.0), ("g", 4.0), ("g", 10.0), ("g", None),
                                (None, 1.0), (None, 2.0), (None, 100.0), (None, 3.0)], "k string, x double")
    got = {r.k: r for r in box_stats(df, ["k"], "x").collect()}
    g = got["g"]
    assert (g.n, g.q1, g.median, g.q3, g.lower_whisker, g.upper_whisker, g.outliers) == \
        (4, 2.5, 3.5, 5.5, 1.0, 10.0, 0)
    n = got[None]
    assert n.n == 4 and n.outliers == 1 and n.upper_whisker == 3.0


def test_latest_rows_keeps_latest_delivery(spark):
    t = dt.datetime
    rows = [(1, 1, 1, 90_000, t(2020, 1, 1)), (1, 1, 1, 90_000, t(2020, 1, 1)),
            (1, 1, 1, 91_000, t(2020, 1, 2)), (1, 1, 2, 92_000, t(2019, 1, 1))]
    df = spark.createDataFrame(rows, "raceId long, driverId long, lap int, ms long, loaded_at timestamp_ntz")
    got = sorted(tuple(r) for r in latest_rows(df, ["raceId", "driverId", "lap"], "loaded_at", ["ms"])
                 .select("lap", "ms").collect())
    assert got == [(1, 91_000), (2, 92_000)]


def test_date_dense_rank_matches_brute_force(spark):
    rnd = random.Random(7)
    dates = [dt.date(1950, 1, 1) + dt.timedelta(days=rnd.randrange(0, 25_000)) for _ in range(300)]
    dates += dates[:40] + [None, None]
    df = spark.createDataFrame([(d,) for d in dates], "d date")
    got = date_dense_rank(df, "d", "r").collect()
    order = {d: i + 1 for i, d in enumerate(sorted({d for d in dates if d is not None}))}
    assert len(got) == len(dates)
    assert all(r.r == (order[r.d] if r.d is not None else None) for r in got)


def test_string_positions_binary_order(spark):
    names = ["alpha, Y", "Zeta, X", "Éclair", "beta", "Zeta, X", None, "", "a"]
    df = spark.createDataFrame([(n,) for n in names], "v string")
    got = {r.v: r.position for r in string_positions(df, "v").collect()}
    distinct = sorted({n for n in names if n is not None}, key=lambda s: s.encode("utf-8"))
    assert got == {n: i + 1 for i, n in enumerate(distinct)}


def test_constructor_mix_threshold_is_strict(spark):
    rows = [("D", "A")] * 7 + [("D", "B")] * 2 + [("D", "C")] * 1 + [("E", "A")] * 4 + [("E", None)] * 1
    career = spark.createDataFrame(rows, "drv_name string, c_name string")
    got = {(r.drv_name, r.c_name): (r.label, r.n) for r in constructor_mix(career, ["D", "E", "F"]).collect()}
    assert got[("D", "C")] == ("Other", 1)
    assert got[("D", "B")] == ("B", 2)          # a share of exactly 0.2 stays
    assert got[("E", None)] == (None, 1)        # null constructor, share 0.2, keeps a null label
    assert ("F", "A") not in got


def test_exact_quantiles_match_numpy_with_odd_groups(spark):
    import numpy as np
    from paddock.operators.quantiles import exact_quantiles
    rnd = random.Random(3)
    rows = []
    for g, n in (("a", 3000), ("b", 1), (None, 37), ("c", 4)):
        rows += [(g, float(rnd.choice([rnd.randint(0, 50), rnd.random() * 100]))) for _ in range(n)]
    rows.append(("d", None))
    df = spark.createDataFrame(rows, "g string, x double")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0, 0.333]
    got = {r.g: r for r in exact_quantiles(df, ["g"], "x", probs, buckets=16).collect()}
    assert "d" not in got
    for g in ("a", "b", None, "c"):
        values = sorted(x for k, x in rows if k == g and x is not None)
        assert got[g].n == len(values)
        expected = np.quantile(values, probs)
        assert [got[g][f"q{i}"] for i in range(len(probs))] == pytest.approx(list(expected), abs=1e-9)


def test_exact_quantiles_over_the_whole_table(spark):
    import numpy as np
    from paddock.operators.quantiles import exact_quantiles
    values = [float(v) for v in range(1, 1001)] + [5.5] * 10
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = exact_quantiles(df, [], "x", [0.1, 0.5, 0.99], buckets=8).first()
    assert got.n == len(values)
    assert [got.q0, got.q1, got.q2] == pytest.approx(list(np.quantile(values, [0.1, 0.5, 0.99])))


def test_count_distinct_values_counts_null_once(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), ("a", None), ("a", 1), ("b", 2)], "k string, v long")
    got = dict(df.groupBy("k").agg(count_distinct_values("v").alias("n")).collect())
    assert got == {"a": 2, "b": 1}
