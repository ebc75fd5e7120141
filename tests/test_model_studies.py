"""Fits and studies of the podium model against dense or brute-force solutions.  All races here are made up."""

import itertools
import math

import numpy as np
import pytest

from helpers import sf_dir
from paddock import jobs
from paddock.operators.logistic import fit_logistic
from paddock.plans.features import FEATURES
from paddock.plans.finishing_orders import fit_order_model, place_chances, race_order_forecast
from paddock.plans.model_studies import backtest_error_ranges, constructor_podium_share, seasonal_retraining
from paddock.plans.strength import driver_and_car_strength


def newton(x, y):
    """A dense logistic fit; returns the mean loss as a function of other rows."""
    means, scales = x.mean(axis=0), x.std(axis=0)

    def design(rows):
        return np.c_[np.ones(len(rows)), (rows - means) / scales]

    at = np.zeros(x.shape[1] + 1)
    for _ in range(60):
        p = 1 / (1 + np.exp(-design(x) @ at))
        at += np.linalg.solve((design(x) * (p * (1 - p))[:, None]).T @ design(x), design(x).T @ (y - p))
    return lambda rows, labels: np.log1p(np.exp(-np.where(labels == 1, 1, -1) * (design(rows) @ at))).mean()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_strength_matches_a_dense_solution(spark, folder):
    results = jobs.read_table(spark, sf_dir(folder), "results")
    races = {}
    for row in results.collect():
        races.setdefault(row.raceId, []).append(row)
    entries = [(("driver", r.driverId), ("constructor", r.constructorId), (len(field) - r.positionOrder) / (len(field) - 1))
               for field in races.values() if len(field) > 1 for r in field]
    place = {name: at for at, name in enumerate(sorted({name for entry in entries for name in entry[:2]}), 1)}
    matrix, target = np.diag([0.0] + [1.0] * len(place)), np.zeros(len(place) + 1)
    for driver, car, y in entries:
        at = [0, place[driver], place[car]]
        matrix[np.ix_(at, at)] += 1
        target[at] += y
    solved = np.linalg.solve(matrix, target)
    got = {(r.kind, r.id): r for r in driver_and_car_strength(results).collect()}
    assert got.keys() == place.keys()
    for name, at in place.items():
        assert math.isclose(got[name].rating, solved[0] + solved[at], rel_tol=1e-9)
        assert got[name].entries == sum(name in entry[:2] for entry in entries)
    assert driver_and_car_strength(results.limit(0)).count() == 0


def test_logistic_fits_side_by_side(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(2000, 2)) * [300, 0.01] + [900, 3]
    chance = 1 / (1 + np.exp(-(x - [900, 3]) @ [0.004, 90]))
    rows = [("noisy", *map(float, v), int(rng.random() < p)) for v, p in zip(x, chance, strict=True)]
    rows += [("separated", *map(float, v), int(v[0] > 900)) for v in x] + [("flat", 1.0, float(v[1]), k % 2) for k, v in enumerate(x)]
    rows += [("one class", *map(float, v), 0) for v in x] + [("noisy", None, 1.0, 1)]
    fits = fit_logistic(spark.createDataFrame(rows, "kind string, a double, b double, y int"), "kind", ["a", "b"], "y")
    assert {name for name, fit in fits.items() if fit.unique} == {"noisy"}
    y = np.array([row[3] for row in rows[:2000]])
    eta = x @ fits["noisy"].coefficients[1:] + fits["noisy"].coefficients[0]
    assert math.isclose(np.log1p(np.exp(-np.where(y == 1, 1, -1) * eta)).mean(), newton(x, y)(x, y), rel_tol=1e-9)


def test_grid_complements_match_dense_fits(spark):
    data_dir = sf_dir("sf0.01")
    got = {r.feature: r for r in jobs.grid_complement_study(spark, data_dir).collect()}
    assert len(got) == 7
    train, test = jobs.training_features_aligned(spark, data_dir).toPandas(), jobs.asof_features(spark, data_dir).toPandas()
    for feature, columns in (("none", ["nr_grid"]), ("podium_perc", ["nr_grid", "podium_perc"])):
        loss = newton(train[columns].to_numpy(float), train.nr_podium.to_numpy())
        assert math.isclose(got[feature].train_loss, loss(train[columns].to_numpy(float), train.nr_podium.to_numpy()), rel_tol=1e-8)
        assert math.isclose(got[feature].test_loss, loss(test[columns].to_numpy(float), test.nr_podium.to_numpy()), rel_tol=1e-6)


def test_constructor_share_looks_at_earlier_dates_only(spark):
    results = spark.createDataFrame([(1, 1, 6, 1), (1, 2, 6, 9), (2, 1, 6, 2), (3, 1, 6, 5), (3, 1, 7, 1), (3, 3, 7, 2)],
                                    "raceId long, driverId long, constructorId long, positionOrder int")
    races = spark.sql("select * from values (1, date'1999-01-01'), (2, date'1999-02-01'), (3, date'1999-03-01') t(raceId, date)")
    got = {(r.raceId, r.driverId): r.c_podium_perc for r in constructor_podium_share(results, races).collect()}
    assert got == {(1, 1): 0, (1, 2): 0, (2, 1): 0.5, (3, 1): 2 / 3, (3, 3): 0}


def starters(spark, seed=1, races=60, size=8):
    """Features of made-up starters whose stronger drivers tend to finish ahead, and their results."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(races, size, len(FEATURES)))
    places = (-(x @ [0.2, -0.5, 1.0, 0.0, -0.3]) + rng.gumbel(size=(races, size))).argsort(axis=1).argsort(axis=1) + 1
    rows = [(race, driver, *x[race, driver].tolist(), int(places[race, driver] <= 3), int(places[race, driver]))
            for race in range(races) for driver in range(size)]
    columns = "raceId long, driverId long, " + ", ".join(f"{f} double" for f in FEATURES) + ", nr_podium int, positionOrder int"
    return spark.createDataFrame(rows, columns), x, places


def test_each_season_learns_from_earlier_ones_only(spark):
    features, x, _ = starters(spark)
    races = spark.createDataFrame([(race, 1996 + race // 20) for race in range(60)], "raceId long, year int")
    got = {r.season: r for r in seasonal_retraining(features, races, first_season=1996).collect()}
    labels = np.array([r.nr_podium for r in features.orderBy("raceId", "driverId").collect()]).reshape(60, 8)
    assert [(s, r.train_rows, r.test_rows) for s, r in sorted(got.items())] == [(1996, 0, 160), (1997, 160, 160), (1998, 320, 160)]
    assert got[1996].intercept is None and got[1996].new_loss is None and got[1996].old_loss > 0
    loss = newton(x[:40].reshape(320, -1), labels[:40].ravel())
    assert math.isclose(got[1998].new_loss, loss(x[40:].reshape(160, -1), labels[40:].ravel()), rel_tol=1e-9)


def test_order_model_reaches_the_greatest_likelihood(spark):
    features, x, places = starters(spark)
    fitted = fit_order_model(features, features)

    def likelihood(at):
        strengths = x @ at
        return sum(s[d] - np.log(np.exp(s[p >= p[d]]).sum()) for s, p in zip(strengths, places, strict=True) for d in range(len(s)))

    at = np.array([fitted[f] for f in FEATURES])
    best = likelihood(at)
    for k, change in itertools.product(range(len(at)), (-0.01, 0.01)):
        assert likelihood(at + change * np.eye(len(at))[k]) < best
    slope = [(likelihood(at + 1e-5 * e) - likelihood(at - 1e-5 * e)) / 2e-5 for e in np.eye(len(at))]
    assert np.allclose(slope, 0, atol=1e-4)
    sums = race_order_forecast(features, fitted).groupBy("raceId").sum("pred_win", "pred_podium").collect()
    assert all(math.isclose(row[1], 1) and math.isclose(row[2], 3) for row in sums)


@pytest.mark.parametrize("strengths", [[0.3, -1.0, 2.0, 0.0, 0.5], [1.0, 2.0, 3.0], [4.0, 1.0], [5.0], [60.0, 20.0, 0.0, 0.0, -30.0]])
def test_place_chances_match_all_orders(strengths):
    win, podium = np.zeros(len(strengths)), np.zeros(len(strengths))
    for order in itertools.permutations(range(len(strengths)), min(3, len(strengths))):
        chance, left = 1.0, list(range(len(strengths)))
        for driver in order:
            chance *= math.exp(strengths[driver]) / math.fsum(math.exp(strengths[d]) for d in left)
            left.remove(driver)
        win[order[0]] += chance
        podium[list(order)] += chance
    got = place_chances(np.array(strengths))
    assert np.allclose(got[0], win, rtol=1e-9) and np.allclose(got[1], podium, rtol=1e-9)


def test_error_ranges_cover_the_spread_of_the_mean(spark):
    rng = np.random.default_rng(3)
    rows = [(k, float(rng.choice([0, 1 / 3, 2 / 3, 1])), float(rng.choice([1 / 3, 1]))) for k in range(400)] + [(900, None, 1.0)]
    table = spark.createDataFrame(rows, "raceId long, sensi double, grid_acc double")
    by_model, by_grid = table.select("raceId", "sensi"), table.select("raceId", "grid_acc")
    got = backtest_error_ranges(by_model, by_grid).collect()
    assert got == backtest_error_ranges(by_model.repartition(7), by_grid.repartition(3)).collect()
    values = np.array([row[1:] for row in rows[:400]])
    for row, of_race in zip(got, (values[:, 0], values[:, 1], values[:, 0] - values[:, 1]), strict=True):
        spread = 1.96 * of_race.std() / 20
        assert row.races == 400 and math.isclose(row.value, of_race.mean(), abs_tol=1e-12)
        assert abs(row.lower - (row.value - spread)) < 0.1 * spread and abs(row.upper - (row.value + spread)) < 0.1 * spread
    assert [tuple(r)[1:] for r in backtest_error_ranges(by_model.limit(0), by_grid).collect()] == [(0, None, None, None)] * 3
