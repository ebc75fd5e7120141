"""Race events, retirements and team-mates on small made-up races, and against plain searches."""

import datetime as dt
import itertools
import random
from collections import defaultdict, deque
from statistics import median

import pytest

from helpers import sf_dir
from paddock import jobs
from paddock.operators.graphs import connected_components, steps_from
from paddock.operators.segments import SIDE_BY_SIDE, steady_stretches, steady_stretches_of_each
from paddock.plans.careers import retirement_curves, teammate_chains
from paddock.plans.race_events import close_battles, pace_phases, pit_lane_traffic, race_passes
from paddock.sources.schemas import RAW_SCHEMAS

LOADED = dt.datetime(2015, 5, 1)


def lap_feed(spark, rows):
    """Laps from (race, driver, lap, position, milliseconds)."""
    return spark.createDataFrame([(r, d, lap, at, "", ms, LOADED) for r, d, lap, at, ms in rows], RAW_SCHEMAS["lap_times"])


def pit_feed(spark, rows):
    """Stops from (race, driver, stop, lap, time of day, milliseconds)."""
    return spark.createDataFrame([(*row[:5], "", row[5], LOADED) for row in rows], RAW_SCHEMAS["pit_stops"])


def results_of(spark, rows):
    return spark.createDataFrame(rows, "raceId long, driverId long, constructorId long")


def rows_of(df):
    return sorted(tuple(row) for row in df.collect())


def test_the_last_car_passes_two(spark):
    orders = {1: [7, 8, 9], 2: [9, 7, 8], 3: [9, 7, 8], 5: [8, 7, 9]}
    laps = [(1, d, lap, at, 90_000) for lap, order in orders.items() for at, d in enumerate(order, 1)]
    assert rows_of(race_passes(lap_feed(spark, laps), pit_feed(spark, []))) == [(1, 2, 3, 2, None), (1, 3, 3, 0, None)]
    stops = [(1, 8, 1, 1, "14:00:00", 20_000), (2, 8, 1, 2, "14:00:00", 20_000)]
    assert rows_of(race_passes(lap_feed(spark, laps), pit_feed(spark, stops))) == [(1, 2, 3, 2, 1), (1, 3, 3, 0, 0)]


def test_battles_end_with_a_gap_or_a_missing_lap(spark):
    gaps = {1: 500, 2: -200, 3: 900, 4: 1500, 5: 100, 6: 100, 7: 1000}  # driver 5 behind driver 4
    total = {4: 0, 5: 0}
    laps = []
    for lap, gap in gaps.items():
        for driver, at in ((4, 100_000 * lap), (5, 100_000 * lap + gap)):
            laps.append((1, driver, lap, 1, at - total[driver]))
            total[driver] = at
    assert rows_of(close_battles(lap_feed(spark, laps))) == [(1, 4, 5, 1, 3, 200, 2), (1, 4, 5, 5, 7, 100, 0)]
    assert rows_of(close_battles(lap_feed(spark, [lap for lap in laps if lap[1:3] != (5, 6)]))) == [(1, 4, 5, 1, 3, 200, 2)]


def test_steady_stretches_match_an_exhaustive_search():
    def cost(part):
        return sum(abs(v - median(part)) for v in part)

    rng = random.Random(8)
    for _ in range(150):
        values = [rng.choice([10, 11, 14, 20, 21]) for _ in range(rng.randint(1, 9))]
        penalty = rng.choice([1, 3, 6, 12])
        cuts = []
        for k in range(len(values)):
            for inner in itertools.combinations(range(1, len(values)), k):
                edges = [0, *inner, len(values)]
                parts = [values[a:b] for a, b in itertools.pairwise(edges)]
                cuts.append((sum(map(cost, parts)) + penalty * len(parts), len(parts), edges[-2::-1], parts))
        best = min(cuts)[3]
        assert steady_stretches(values, penalty) == [(len(part), median(part)) for part in best]
    assert steady_stretches([], 5) == []


def test_series_cut_side_by_side_do_not_touch_each_other():
    rng = random.Random(5)
    series = [[rng.choice([10, 11, 14, 20, 21]) for _ in range(rng.randint(0, 30))] for _ in range(2 * SIDE_BY_SIDE + 3)]
    series[7] = [10 ** 15, 10 ** 15 + 40, 3]  # too large for sums of 64 bits
    assert list(steady_stretches_of_each(series, 6)) == [steady_stretches(values, 6) for values in series]
    assert steady_stretches(series[7], 60) == [(2, 10 ** 15 + 20), (1, 3)]


def test_a_slower_second_half_is_a_phase_of_its_own(spark):
    laps = [(3, 1, lap, 1, 90_000 if lap <= 10 else 95_000) for lap in range(1, 22) if lap != 4]
    assert rows_of(pace_phases(lap_feed(spark, laps))) == [(3, 1, 1, 1, 10, 9, 90_000.0), (3, 1, 2, 11, 21, 11, 95_000.0)]


def test_cars_that_share_the_pit_lane(spark):
    stops = [(1, 1, 1, 9, "14:00:00", 20_000), (1, 2, 1, 9, "14:00:10", 20_000), (1, 3, 1, 9, "14:00:30", 5000),
             (2, 1, 1, 9, "23:59:59", 5000), (2, 1, 2, 9, "23:59:59", 9000), (2, 2, 1, 9, "24:00:00", 5000),
             (2, 3, 1, 9, "12:00:00", 0), (3, 1, 1, 9, "noon", 5000)]
    assert rows_of(pit_lane_traffic(pit_feed(spark, stops))) == [(1, 3, 2, 50_410_000, 10_000), (2, 2, 1, 86_399_000, 0)]


def test_cars_that_finish_count_as_running(spark):
    schema = "raceId long, constructorId long, laps int, positionText string"
    results = spark.createDataFrame([(1, 6, 5, "R"), (1, 6, 10, "R"), (2, 6, 5, "3"), (2, 6, 60, "1"), (9, 6, 1, "R")], schema)
    races = spark.createDataFrame([(1, 1994), (2, 1990)], "raceId long, year int")
    assert rows_of(retirement_curves(results, races)) == [(1990, 6, 5, 4, 1, 0.75), (1990, 6, 10, 2, 1, 0.375)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_team_mate_chains_match_a_plain_search(spark, folder):
    teams = defaultdict(set)
    entries = jobs.read_table(spark, sf_dir(folder), "results").select("raceId", "constructorId", "driverId").collect()
    for row in entries:
        teams[row.raceId, row.constructorId].add(row.driverId)
    mates = {row.driverId: set() for row in entries}
    for team in teams.values():
        for driver in team:
            mates[driver] |= team - {driver}

    def search(start):
        found, waiting = {start: 0}, deque([start])
        while waiting:
            at = waiting.popleft()
            for mate in mates[at] - found.keys():
                found[mate] = found[at] + 1
                waiting.append(mate)
        return found

    links = search(1)  # the driver entered in most races
    expected = [(d, len(mates[d]), links.get(d), min(search(d))) for d in sorted(mates)]
    assert rows_of(jobs.teammate_chains(spark, sf_dir(folder))) == expected


def test_long_chains_and_drivers_without_team_mates(spark):
    chain = results_of(spark, [(k, d, 1) for k in range(6) for d in (k + 10, k + 11)] + [(9, 4, 1), (9, 4, 1), (9, 5, 2)])
    found = {row.driverId: tuple(row)[1:] for row in teammate_chains(chain, start=10).collect()}
    assert found[16] == (1, 6, 10) and found[12] == (2, 2, 10) and found[4] == (0, None, 4) and found[5] == (0, None, 5)
    assert teammate_chains(chain.limit(0)).count() == 0


def test_a_hub_with_links_to_most_nodes(spark):
    pairs = [(1, k) for k in range(2, 3000)] + [(2999, 5000), (7000, 7001)]
    links = spark.createDataFrame(pairs + [(b, a) for a, b in pairs], "a long, b long")
    groups = {row.node: row.component for row in connected_components(links).collect()}
    assert len(groups) == 3002 and groups[5000] == 1 and groups[7001] == 7000
    steps = {row.node: row.steps for row in steps_from(1, links).collect()}
    assert len(steps) == 3000 and steps[5000] == 2 and steps[17] == 1
