import pytest
from helpers import sf_dir

from paddock import jobs
from paddock.plans import evaluation as E
from paddock.plans.race_analysis import pit_stop_effect


def predictions_for(spark, tn, fn, fp, tp, race=940):
    rows = ([(race, 0, 0)] * tn + [(race, 0, 1)] * fn + [(race, 1, 0)] * fp + [(race, 1, 1)] * tp)
    return spark.createDataFrame(rows, "raceId long, pred_podium int, nr_podium int")


def test_confusion_metrics_match_published_single_race(spark):
    m = E.confusion_metrics(predictions_for(spark, 17, 2, 2, 1)).first()
    assert (m.tn, m.fn, m.fp, m.tp) == (17, 2, 2, 1)
    assert m.accuracy == pytest.approx(0.8182, abs=5e-5)
    assert m.no_info == pytest.approx(0.8636, abs=5e-5)
    assert m.kappa == pytest.approx(0.2281, abs=5e-5)
    assert m.sensitivity == pytest.approx(1 / 3)
    assert m.specificity == pytest.approx(0.89474, abs=5e-6)
    assert m.ppv == pytest.approx(1 / 3)
    assert m.npv == pytest.approx(0.89474, abs=5e-6)
    assert m.prevalence == pytest.approx(0.13636, abs=5e-6)
    assert m.detection_rate == pytest.approx(0.04545, abs=5e-6)
    assert m.detection_prevalence == pytest.approx(0.13636, abs=5e-6)
    assert m.balanced_accuracy == pytest.approx(0.61404, abs=5e-6)


def test_confusion_metrics_without_positives_gives_nulls(spark):
    m = E.confusion_metrics(predictions_for(spark, 5, 0, 3, 0)).first()
    assert m.sensitivity is None and m.balanced_accuracy is None and m.ppv == 0.0 and m.tp == 0


def test_confusion_tests_match_published_single_race(spark):
    metrics = E.confusion_metrics(predictions_for(spark, 17, 2, 2, 1))
    t = E.confusion_tests(metrics).first()
    assert t.acc_lower == pytest.approx(0.5972, abs=5e-5)
    assert t.acc_upper == pytest.approx(0.9481, abs=5e-5)
    assert t.acc_p_value == pytest.approx(0.8283, abs=5e-5)
    assert t.mcnemar_p == 1.0


def test_exact_tests_match_a_plain_python_reference(spark):
    import random
    from pyspark.sql import functions as F

    import reference_stats as R
    rnd = random.Random(1)
    rows = [(17, 2, 2, 1), (0, 0, 3, 0), (5, 0, 0, 0), (0, 0, 0, 4), (1, 3, 0, 0), (0, 20, 0, 0)]
    rows += [tuple(rnd.randint(0, 25) for _ in range(4)) for _ in range(150)]
    rows = [(i,) + r for i, r in enumerate(rows) if sum(r) > 0]
    counts = spark.createDataFrame(rows, "raceId long, tn long, fn long, fp long, tp long")
    n = F.col("tn") + F.col("fn") + F.col("fp") + F.col("tp")
    metrics = counts.withColumn("no_info", F.greatest(F.col("tp") + F.col("fn"), F.col("tn") + F.col("fp")) / n)
    got = {r.raceId: r for r in E.confusion_tests(metrics).collect()}
    for race, tn, fn, fp, tp in rows:
        total, hits = tn + fn + fp + tp, tp + tn
        lo, hi = R.clopper_pearson(hits, total)
        expected = (lo, hi, R.binom_upper_tail(hits, total, max(tp + fn, tn + fp) / total), R.mcnemar_p(fp, fn))
        r = got[race]
        assert (r.acc_lower, r.acc_upper, r.acc_p_value, r.mcnemar_p) == pytest.approx(expected, abs=1e-10)
    # 3 against 0 discordant pairs: (|3 - 0| - 1)^2 / 3 = 4/3 on one degree of freedom.
    assert R.mcnemar_p(3, 0) == pytest.approx(0.24821307, abs=1e-7)


def test_sensitivity_distribution_shares(spark):
    counts = {0.0: 34, 1 / 3: 124, 2 / 3: 105, 1.0: 14}
    rows = [(i, s) for s, n in counts.items() for i in range(n)]
    got = {round(r.sensi, 4): (r.races, r.share) for r in
           E.sensitivity_distribution(spark.createDataFrame(rows, "test_race long, sensi double")).collect()}
    assert got[0.0] == (34, pytest.approx(0.1227, abs=5e-5))
    assert got[0.3333] == (124, pytest.approx(0.4477, abs=5e-5))
    assert got[0.6667] == (105, pytest.approx(0.3791, abs=5e-5))
    assert got[1.0] == (14, pytest.approx(0.0505, abs=5e-5))


def test_grid_baseline_counts_grid_zero_and_repeats(spark):
    # Race 1: podium from grids 1, 0 (pit lane), 5 -> 2/3; race 2: grids 1, 2, 3 with a
    # repeated row of the winner -> 4/3 rows counted; race 3 before the cutoff.
    rows = [(1, 5, 1, 1), (1, 5, 2, 0), (1, 5, 3, 5),
            (2, 6, 1, 1), (2, 6, 1, 1), (2, 6, 2, 2), (2, 6, 3, 3),
            (3, 1, 1, 9)]
    master = spark.createDataFrame(rows, "raceId long, race_d_rank int, position int, grid int")
    got = {round(r.grid_acc, 4): r.races for r in E.grid_baseline(master, 5).collect()}
    assert got == {0.6667: 1, 1.3333: 1}


def test_predict_podium_marks_ties(spark):
    scored = spark.createDataFrame(
        [(1, d, p, 0) for d, p in [(1, 0.9), (2, 0.9), (3, 0.5), (4, 0.4), (5, 0.1)]] + [(2, 9, 0.3, 1)],
        "raceId long, driverId long, pred double, nr_podium int")
    got = {(r.raceId, r.driverId): r.pred_podium for r in E.predict_podium(scored).collect()}
    assert [got[(1, d)] for d in range(1, 6)] == [1, 1, 1, 1, 0]
    assert got[(2, 9)] == 1


def test_score_podium_null_feature(spark):
    from paddock.plans.features import FEATURES
    df = spark.createDataFrame([tuple([1.0] * 5), (None, 1.0, 1.0, 1.0, 1.0)],
                               ", ".join(f"{f} double" for f in FEATURES))
    got = [r.pred for r in E.score_podium(df).collect()]
    assert got[0] is not None and 0 < got[0] < 1 and got[1] is None


def test_pit_stop_effect_of_made_up_laps(spark):
    laps = spark.sql("""
        select 1L raceId, driver driverId, lap, ms milliseconds, timestamp_ntz'2015-01-01 00:00:00' + at loaded_at
        from values (7L, 1, 90L, interval 0 day), (7L, 2, 99L, interval 0 day), (7L, 2, 100L, interval 1 day),
            (7L, 3, 110L, interval 0 day), (7L, 4, 90L, interval 0 day), (7L, 5, 90L, interval 0 day),
            (8L, 3, 95L, interval 0 day), (7L, null, 90L, interval 0 day) t(driver, lap, ms, at)""")
    stops = spark.sql("""
        select 1L raceId, driver driverId, stop, lap, timestamp_ntz'2015-01-01 00:00:00' loaded_at
        from values (7L, 1, 2), (7L, 2, 5), (8L, 1, 2), (9L, 1, 1), (7L, 3, null) t(driver, stop, lap)""")
    found = {(r.driverId, r.stop): tuple(r)[4:] for r in pit_stop_effect(laps, stops).collect()}
    assert found == {(7, 1): (100, 110, 90.0, 30.0), (7, 2): (90, None, 90.0, None), (8, 1): (None, 95, 95.0, None),
                     (9, 1): (None, None, None, None), (7, 3): (None, None, 90.0, None)}


def test_a_single_race_is_evaluated_like_in_the_backtest(spark):
    data_dir = sf_dir("sf0.001")
    backtested = jobs.backtest(spark, data_dir).orderBy("test_race").collect()
    master = jobs.master(spark, data_dir)
    for row in backtested[::7]:
        single = E.single_race_evaluation(master, row.test_race)
        got = single.first()
        assert (got.raceId, got.accuracy, got.no_info, got.sensitivity) == (row.test_race, row.accuracy, row.no_info, row.sensi)
    # Careers are cut to the entrants of the race before anything is summed over them.
    plan = single._jdf.queryExecution().optimizedPlan().toString()
    careers = plan[plan.index("Window"):]
    assert careers.count("Join LeftSemi") >= careers.count("percentile(")


def test_model_evaluation_compares_all_backtested_races(spark):
    compared = jobs.podium_model_evaluation(spark, sf_dir("sf0.01")).collect()
    for method in ("model", "grid"):
        rows = [row for row in compared if row.method == method]
        assert rows and abs(sum(row.share for row in rows) - 1) < 1e-9 and all(row.races > 0 for row in rows)
    baseline = jobs.grid_baseline(spark, sf_dir("sf0.01")).collect()
    assert sorted((r.sensi, r.races) for r in compared if r.method == "grid") == sorted((r.grid_acc, r.races) for r in baseline)
