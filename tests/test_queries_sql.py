"""Each job with a plain-SQL statement of its result must agree with DuckDB running it.

Runs over the smallest archive and over the copy with nulls, repeated rows and
repeated keys.
"""

import pytest

from helpers import assert_matches_sql, sf_dir
from paddock import jobs
from paddock.sqlcheck import reference_sql

# Jobs whose result a SQL statement states, keyed by job name.
CHECKED = [
    "clean_results", "clean_drivers", "clean_circuits", "clean_constructors", "clean_pit_stops",
    "clean_races", "clean_lap_times", "results_star_join", "fastest_laps", "pit_stop_summary",
    "career_totals", "driver_constructors", "data_coverage", "most_wins",
    "constructor_decade_podiums", "median_race_time", "circuit_race_counts",
    "regional_race_counts", "age_by_decade", "drivers_by_decade",
    "lap_detail", "career_table", "race_locations", "race_dates", "race_entrants",
    "race_entrants_all", "dimension_values", "race_laps", "lap_time_series", "head_to_head",
    "cumulative_gap", "career_metrics", "constructor_mix", "podium_coordinates",
    "podium_locations", "podium_counts_all_values", "cumulative_leaderboard",
    "cumulative_leaderboard_all_dims",
    "training_features", "training_features_aligned", "asof_features", "score_podium",
    "predict_podium", "confusion_metrics", "backtest", "sensitivity_distribution",
    "grid_baseline", "actual_vs_predicted", "feature_by_label",
    "raw_ingest_validate", "raw_validation_report", "late_lap_arrivals",
    "master_table_build", "dashboard_tables_build", "position_changes", "pit_stop_effect",
    "lap_running_totals", "championship_standings", "constructor_label_order",
    "results_timing_reconciliation",
    "race_passes", "close_battles", "pit_lane_traffic", "retirement_curves", "next_race_forecast",
]

# The odd copy is checked on the jobs that see its nulls and repeats first-hand.
ODD = [
    "clean_results", "clean_drivers", "clean_circuits", "clean_pit_stops", "clean_lap_times",
    "results_star_join", "fastest_laps", "pit_stop_summary", "most_wins", "data_coverage",
    "constructor_decade_podiums", "median_race_time", "circuit_race_counts",
    "regional_race_counts", "age_by_decade", "lap_detail", "career_table", "race_entrants_all",
    "podium_counts_all_values", "cumulative_leaderboard_all_dims", "training_features",
    "asof_features", "confusion_metrics", "grid_baseline", "raw_validation_report",
    "late_lap_arrivals", "raw_ingest_validate", "position_changes", "pit_stop_effect",
    "lap_running_totals", "championship_standings", "constructor_label_order",
    "results_timing_reconciliation",
    "race_passes", "close_battles", "pit_lane_traffic", "retirement_curves", "next_race_forecast",
]


def _check(spark, name, folder):
    data_dir = sf_dir(folder)
    assert_matches_sql(getattr(jobs, name)(spark, data_dir), data_dir, reference_sql(name))


@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_sql_smallest(spark, name):
    _check(spark, name, "sf0.001")


@pytest.mark.parametrize("name", ODD)
def test_job_matches_sql_odd_rows(spark, name):
    _check(spark, name, "odd")


def test_master_matches_sql_mid_scale(spark):
    data_dir = sf_dir("sf0.01")
    assert_matches_sql(jobs.master(spark, data_dir), data_dir, reference_sql("master_table"))
