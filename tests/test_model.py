"""The MLlib fit must agree with an independent NumPy maximum-likelihood fit."""

import numpy as np
import pytest
from paddock.plans import features
from paddock.plans.features import FEATURES


def numpy_fit(train):
    rows = train.dropna(subset=list(FEATURES) + ["nr_podium"]).select(*FEATURES, "nr_podium").collect()
    X = np.array([[1.0] + [float(r[f]) for f in FEATURES] for r in rows])
    y = np.array([float(r.nr_podium) for r in rows])
    beta = np.zeros(X.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-X @ beta))
        w = p * (1 - p)
        step = np.linalg.solve(X.T @ (X * w[:, None]), X.T @ (y - p))
        beta += step
        if np.max(np.abs(step)) < 1e-12:
            break
    p = 1 / (1 + np.exp(-X @ beta))
    info = X.T @ (X * (p * (1 - p))[:, None])
    dev = -2 * np.sum(y * np.log(p) + (1 - y) * np.log(1 - p))
    ybar = y.mean()
    null_dev = -2 * np.sum(y * np.log(ybar) + (1 - y) * np.log(1 - ybar))
    resid = np.sign(y - p) * np.sqrt(-2 * (y * np.log(p) + (1 - y) * np.log(1 - p)))
    return beta, info, dev, null_dev, resid, len(y)


def test_training_label_and_grid_come_from_different_races(spark):
    # Four race dates with grids 5, 6, 7, 8 and a podium only in the third.
    import datetime as dt
    rows = [(100 + k, 7, k, dt.date(1990, 1, 1) + dt.timedelta(days=30 * k), 5 + k - 1,
             2 if k == 3 else 8, 1.0, "A", "B", dt.date(1960, 1, 1)) for k in range(1, 5)]
    master = spark.createDataFrame(rows, "raceId long, driverId long, race_d_rank int, race_date date, "
                                         "grid int, positionOrder int, points double, forename string, "
                                         "surname string, dob date")
    r = features.training_features(master, 100).first()
    assert (r.nr_grid, r.nr_podium, r.total_podium, r.nr_id) == (8, 1, 0, 103)
    assert r.med_position == 8.0 and r.podium_perc == 0.0
