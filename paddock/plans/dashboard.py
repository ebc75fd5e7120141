"""Tables and queries behind the race dashboard.

Two derived tables feed it: `lap_detail` (every current lap with race and driver
labels) and `career_table` (master rows with age, age band and podium flags).
The picker, chart and table queries are parameterised functions over them, and
the `*_all` variants precompute a query for every parameter value in one job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.columns import (
    age_band,
    concat_labels,
    driver_label,
    parse_ymd,
    round_hundredths,
    years_between,
)
from paddock.operators.aggregates import running_sum_strict
from paddock.operators.ranking import bucketed_dense_rank, string_positions

CAREER_DIMENSIONS = ("drv_name", "nationality", "c_name", "ra_group")
LEADERBOARD_DIMENSIONS = ("nationality", "c_name", "drv_name")


def _check_dim(dim: str, allowed) -> None:
    if dim not in allowed:
        raise ValueError(f"dimension must be one of {', '.join(allowed)}; got {dim!r}")


def lap_detail(clean_laps: DataFrame, master: DataFrame) -> DataFrame:
    """Each current lap with race and driver attributes and display labels.

    Distinct master tuples are left-joined on (raceId, driverId); a lap matching two
    tuples appears twice.  Labels write a null part as `NA`.
    """
    tuples = master.select(
        "raceId", "driverId", "forename", "surname", "race_date", "location", "country",
        "name", "grid", F.col("position").alias("f_position"),
    ).distinct()
    return clean_laps.join(tuples, ["raceId", "driverId"], "left").select(
        "raceId", "driverId", "lap", "position", "l_time", "forename", "surname", "race_date",
        "location", "country", "name", "grid", "f_position",
        concat_labels("location", "country", sep=", ").alias("race_location"),
        driver_label().alias("drv_name"),
    ).withColumn("dp_name", concat_labels("f_position", "drv_name", sep=":"))


def career_table(master: DataFrame) -> DataFrame:
    """Master rows with a birth date, plus name label, race-day age, age band and flags."""
    return (
        master.where(F.col("dob").isNotNull())
        .withColumn("drv_name", driver_label())
        .withColumn("race_age", years_between("dob", "race_date"))
        .withColumn("ra_group", age_band("race_age"))
        .withColumn("podium", F.col("positionOrder").between(1, 3).cast("int"))
        .withColumn("win", (F.col("positionOrder") == 1).cast("int"))
    )


# Pickers ---------------------------------------------------------------------

def race_locations(laps: DataFrame) -> DataFrame:
    """Distinct race locations with lap data, numbered in binary (code point) order."""
    return string_positions(laps, "race_location")


def race_dates(laps: DataFrame, location: str) -> DataFrame:
    """Distinct race dates at one location, numbered from newest to oldest."""
    rows = laps.where(F.col("race_location") == location)
    return bucketed_dense_rank(rows, "race_date", F.year(F.col("_v")), "position", descending=True)


def _entrants(laps: DataFrame, groups: list[str]) -> DataFrame:
    triples = laps.groupBy(*groups, "raceId", "driverId", "dp_name").agg(
        F.min("f_position").alias("_fp"))
    order = Window.partitionBy(*groups, "raceId").orderBy(
        F.asc_nulls_last("_fp"), F.asc("dp_name"), F.asc("driverId"))
    return triples.withColumn("position", F.row_number().over(order).cast("int")).drop("_fp")


def race_entrants(laps: DataFrame, location: str, date) -> DataFrame:
    """Entrants of the race(s) at a location and date, in finishing order per race."""
    rows = laps.where((F.col("race_location") == location) & (F.col("race_date") == parse_ymd(F.lit(date))))
    return _entrants(rows, []).select("raceId", "driverId", "dp_name", "position")


def race_entrants_all(laps: DataFrame) -> DataFrame:
    """`race_entrants` for every location and date with lap data, in one job."""
    return _entrants(laps, ["race_location", "race_date"]).select(
        "race_location", "race_date", "raceId", "driverId", "dp_name", "position")


def dimension_values(career: DataFrame, dim: str) -> DataFrame:
    """Distinct non-null values of a career dimension, numbered in binary order."""
    _check_dim(dim, CAREER_DIMENSIONS)
    return string_positions(career.select(F.col(dim).alias("value")), "value")


# Race views ------------------------------------------------------------------

def race_laps(laps: DataFrame, location: str, date) -> DataFrame:
    """All lap rows of the race(s) at a location and date."""
    return laps.where((F.col("race_location") == location) & (F.col("race_date") == parse_ymd(F.lit(date))))


def lap_time_series(laps: DataFrame, race_id: int, d1: int, d2: int) -> DataFrame:
    """Lap times of two drivers in one race, in long form."""
    return laps.where((F.col("raceId") == race_id) & F.col("driverId").isin(d1, d2)).select(
        "driverId", "drv_name", "lap", "l_time")


def _pair_laps(laps: DataFrame, race_id: int, d1: int, d2: int) -> DataFrame:
    """One row per lap present for either driver, with both lap times in ms."""
    if d1 == d2:
        raise ValueError("the two drivers must differ")
    rows = laps.where((F.col("raceId") == race_id) & F.col("driverId").isin(d1, d2))
    per_lap = rows.groupBy("raceId", "lap").agg(
        F.max(F.when(F.col("driverId") == d1, F.col("l_time"))).alias("_t1"),
        F.max(F.when(F.col("driverId") == d2, F.col("l_time"))).alias("_t2"),
    )
    order = [F.col("lap")]
    return (per_lap.withColumn("_s1", running_sum_strict(F.col("_t1"), ["raceId"], order))
            .withColumn("_s2", running_sum_strict(F.col("_t2"), ["raceId"], order)))


def head_to_head(laps: DataFrame, race_id: int, d1: int, d2: int) -> DataFrame:
    """Lap-by-lap comparison of two drivers: times, difference, running totals and gap.

    Differences are driver 2 minus driver 1; every value is in seconds rounded to
    0.01 s half to even, computed in milliseconds first.  A running total is null
    from the first lap its driver lacks.
    """
    pair = _pair_laps(laps, race_id, d1, d2)
    return pair.select(
        "lap",
        round_hundredths("_t1").alias("d1_time"),
        round_hundredths("_t2").alias("d2_time"),
        round_hundredths(F.col("_t2") - F.col("_t1")).alias("lap_diff"),
        round_hundredths("_s1").alias("d1_total"),
        round_hundredths("_s2").alias("d2_total"),
        round_hundredths(F.col("_s2") - F.col("_s1")).alias("total_diff"),
    )


def cumulative_gap(laps: DataFrame, race_id: int, d1: int, d2: int) -> DataFrame:
    """Unrounded running gap (driver 2 minus driver 1, seconds) per lap."""
    pair = _pair_laps(laps, race_id, d1, d2)
    return pair.select("lap", ((F.col("_s2") - F.col("_s1")) / 1000.0).alias("gap"))


# Career views ----------------------------------------------------------------

def career_metrics(career: DataFrame, drivers) -> DataFrame:
    """Total races (distinct), podiums and wins per chosen driver name, three ordered rows each."""
    totals = career.where(F.col("drv_name").isin(list(drivers))).groupBy("drv_name").agg(
        F.count_distinct("raceId").cast("long").alias("Total Races"),
        F.sum("podium").cast("long").alias("Total Podiums"),
        F.sum("win").cast("long").alias("Total Wins"),
    )
    long = totals.unpivot("drv_name", ["Total Races", "Total Podiums", "Total Wins"], "metric", "value")
    order = F.when(F.col("metric") == "Total Races", 1).when(F.col("metric") == "Total Podiums", 2).otherwise(3)
    return long.withColumn("metric_order", order.cast("int"))


def constructor_mix(career: DataFrame, drivers, threshold: float = 0.2) -> DataFrame:
    """Rows and share per constructor for the first two chosen drivers; small shares are `Other`."""
    chosen = list(drivers)[:2]
    counts = career.where(F.col("drv_name").isin(chosen)).groupBy("drv_name", "c_name").agg(
        F.count(F.lit(1)).alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("drv_name"))
    return counts.withColumn("share", share).select(
        "drv_name", "c_name",
        F.when(F.col("share") < threshold, F.lit("Other")).otherwise(F.col("c_name")).alias("label"),
        "n", "share",
    )


def constructor_label_order(career: DataFrame, threshold: float = 0.2) -> DataFrame:
    """Constructor labels over all drivers, placed by their mean number of rows per driver and constructor.

    Labels are made as in `constructor_mix`, so a chart of any driver can follow this order.
    """
    counts = career.groupBy("drv_name", "c_name").agg(F.count(F.lit(1)).alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("drv_name"))
    labelled = counts.withColumn("label", F.when(share < threshold, F.lit("Other")).otherwise(F.col("c_name")))
    means = labelled.where(F.col("label").isNotNull()).groupBy("label").agg(F.avg("n").alias("mean_n"))
    place = F.row_number().over(Window.orderBy("mean_n", "label"))  # one row per constructor name
    return means.withColumn("position", place.cast("int"))


def _podiums_of(career: DataFrame, dim: str, value) -> DataFrame:
    _check_dim(dim, CAREER_DIMENSIONS)
    return career.where((F.col(dim) == F.lit(value)) & (F.col("podium") == 1))


def podium_coordinates(career: DataFrame, dim: str, value) -> DataFrame:
    """Podium count per circuit coordinate for one value of a career dimension."""
    return _podiums_of(career, dim, value).groupBy("lng", "lat").agg(
        F.count(F.lit(1)).alias("podiums"))


def podium_locations(career: DataFrame, dim: str, value) -> DataFrame:
    """Podium count per race location for one value of a career dimension."""
    rows = _podiums_of(career, dim, value).withColumn(
        "race_location", concat_labels("location", "country", sep=", "))
    return rows.groupBy("race_location").agg(F.count(F.lit(1)).alias("podiums")).select(
        F.lit(value).cast("string").alias("filter_value"), "race_location", "podiums")


def podium_counts_all_values(career: DataFrame) -> DataFrame:
    """Podium counts per coordinate for every value of every dashboard dimension.

    One scan: each podium row is expanded into one (dim, value) pair per dimension,
    then counted per (dim, value, lng, lat).
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(d).alias("dim"), F.col(d).cast("string").alias("value"))
        for d in CAREER_DIMENSIONS
    ])).alias("_p")
    return (career.where(F.col("podium") == 1).select(pairs, "lng", "lat")
            .groupBy(F.col("_p.dim").alias("dim"), F.col("_p.value").alias("value"), "lng", "lat")
            .agg(F.count(F.lit(1)).alias("podiums")))


def _leaderboard(career: DataFrame, dim: str, k: int) -> DataFrame:
    _check_dim(dim, LEADERBOARD_DIMENSIONS)
    rows = career.select(F.col(dim).cast("string").alias("value"), "race_year", "podium")
    totals = rows.groupBy("value").agg(F.sum("podium").alias("_total"))
    # The leaders are a top-k report: at most k rows, cut through ties.
    top = totals.orderBy(F.desc("_total"), F.asc_nulls_first("value")).limit(k).select("value")
    yearly = rows.join(top, rows["value"].eqNullSafe(top["value"]), "left_semi") \
        .groupBy("value", "race_year").agg(F.sum("podium").alias("_p"))
    years = yearly.select("race_year").distinct()
    leaders = top.agg(F.collect_list(F.struct("value")).alias("_l")).scalar()
    grid = years.select("race_year", F.explode(leaders).alias("_v")).select(
        F.col("_v.value").alias("value"), "race_year")
    filled = grid.join(
        yearly.withColumnRenamed("value", "_value").withColumnRenamed("race_year", "_year"),
        grid["value"].eqNullSafe(F.col("_value")) & (grid["race_year"] == F.col("_year")),
        "left",
    ).select("value", "race_year", F.coalesce(F.col("_p"), F.lit(0)).cast("long").alias("podiums"))
    running = Window.partitionBy("value").orderBy("race_year").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return filled.withColumn("cumulative_podiums", F.sum("podiums").over(running).cast("long"))


def cumulative_leaderboard(career: DataFrame, dim: str, k: int = 10) -> DataFrame:
    """Running podium totals per year for the k values of `dim` with most podiums.

    Years are those in which any leader raced; a leader absent that year gets 0.
    """
    return _leaderboard(career, dim, k)


def cumulative_leaderboard_all_dims(career: DataFrame, k: int = 10) -> DataFrame:
    """`cumulative_leaderboard` for nationality, constructor and driver, tagged by dim."""
    parts = [_leaderboard(career, d, k).select(F.lit(d).alias("dim"), "*") for d in LEADERBOARD_DIMENSIONS]
    return reduce(DataFrame.unionByName, parts)
