"""Validation and report queries over the master table and the raw archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.columns import decade, format_percent, years_between
from paddock.operators.aggregates import box_stats, count_if, null_safe_join, strict_min
from paddock.operators.quantiles import exact_quantiles
from paddock.operators.ranking import top_k_distinct, top_k_distinct_per_group, top_k_with_ties


def _podium(position: str = "position"):
    return F.col(position).between(1, 3)


def career_totals(results: DataFrame, drivers: DataFrame, forenames, surnames) -> DataFrame:
    """Wins, podiums and points per full name for the chosen forenames and surnames.

    Both lists are matched exactly and separately; namesakes with different ids
    merge.  Wins and podiums count `position` (a null position is neither).
    """
    named = drivers.where(F.col("forename").isin(list(forenames)) & F.col("surname").isin(list(surnames)))
    return (
        results.join(named.select("driverId", "forename", "surname"), "driverId")
        .groupBy("forename", "surname")
        .agg(
            count_if(F.col("position") == 1).alias("career_wins"),
            count_if(_podium()).alias("career_podium"),
            F.sum("points").alias("total_points"),
        )
    )


def driver_constructors(results: DataFrame, drivers: DataFrame, constructors: DataFrame,
                        driver_ids) -> DataFrame:
    """Distinct (constructor name, forename, surname) the chosen drivers raced for."""
    return (
        results.where(F.col("driverId").isin(list(driver_ids)))
        .select("driverId", "constructorId")
        .join(drivers.select("driverId", "forename", "surname"), "driverId", "left")
        .join(constructors.select("constructorId", F.col("name").alias("c_name")),
              "constructorId", "left")
        .select("c_name", "forename", "surname")
        .distinct()
    )


def data_coverage(lap_times: DataFrame, pit_stops: DataFrame, races: DataFrame) -> DataFrame:
    """Earliest race date covered by lap times, by pit stops and by the calendar.

    The minimum is strict: a feed row whose race is unknown makes that source null.
    The feeds are first reduced to their distinct race ids, so only one row per race
    meets the calendar.
    """
    dates = races.select("raceId", "date")

    def oldest(feed: DataFrame, label: str) -> DataFrame:
        ids = feed.select("raceId").distinct()
        return ids.join(dates, "raceId", "left").agg(
            strict_min("date").alias("oldest_race")
        ).select(F.lit(label).alias("source"), "oldest_race")

    calendar = races.agg(F.min("date").alias("oldest_race")).select(
        F.lit("races").alias("source"), "oldest_race")
    return oldest(lap_times, "lap_times").unionByName(oldest(pit_stops, "pit_stops")).unionByName(calendar)


def most_wins(master: DataFrame, k: int = 5) -> DataFrame:
    """Drivers with the most wins: top k by wins per full name, ties at the boundary kept.

    Every master row counts (tied-lap repeats too); wins and podiums count
    `position`, and the shares are formatted like `56.2%`.
    """
    per_driver = master.groupBy("forename", "surname").agg(
        count_if(F.col("position") == 1).alias("total_wins"),
        count_if(_podium()).alias("total_podium"),
        F.max("race_date").alias("last_race"),
        F.count(F.lit(1)).alias("total_races"),
    )
    return top_k_with_ties(per_driver, "total_wins", k).select(
        "surname", "total_wins", "total_podium", "last_race", "total_races",
        format_percent("total_wins", "total_races").alias("win_perc"),
        format_percent("total_podium", "total_races").alias("podium_perc"),
    )


def constructor_decade_podiums(master: DataFrame, k: int = 3,
                               exclude: str | None = "Cooper-Climax") -> DataFrame:
    """Each decade's constructors with the k largest distinct podium counts.

    `exclude` is removed after ranking, so its place is not refilled.
    """
    per_decade = master.groupBy("c_name", decade("race_year").alias("decade")).agg(
        count_if(_podium()).alias("decade_podium"))
    with_total = per_decade.withColumn(
        "total_podium", F.sum("decade_podium").over(Window.partitionBy("c_name")))
    kept = top_k_distinct_per_group(with_total, ["decade"], "decade_podium", k)
    if exclude is not None:
        kept = kept.where(~F.col("c_name").eqNullSafe(F.lit(exclude)))
    return kept.select("c_name", "decade", "decade_podium", F.col("total_podium").cast("long"))


def _busiest_circuit_names(master: DataFrame, k: int) -> DataFrame:
    counts = master.groupBy("name").agg(F.count_distinct("raceId").alias("total_races"))
    return top_k_distinct(counts, "total_races", k)


def median_race_time(master: DataFrame, k: int = 3) -> DataFrame:
    """Median finishing time (ms) per year at the circuit names with the k largest race counts.

    The busiest circuits are by definition the hottest groups, so the median uses the
    bucketed exact-quantile operator rather than one in-memory map per group.
    """
    kept = _busiest_circuit_names(master, k)
    rows = master.join(kept, master["name"].eqNullSafe(kept["name"]), "left_semi")
    groups = rows.select("name", "race_year").distinct()
    medians = exact_quantiles(rows, ["name", "race_year"], "f_time", [0.5], ["med_time"])
    with_median = null_safe_join(groups, medians.drop("n"), ["name", "race_year"], "left")
    return null_safe_join(with_median, kept, ["name"]).select(
        "name", "race_year", "total_races", "med_time")


def approx_median_race_time(master: DataFrame, k: int = 3, accuracy: int = 10_000) -> DataFrame:
    """As `median_race_time`, with the median from a mergeable quantile sketch."""
    kept = _busiest_circuit_names(master, k)
    rows = master.join(kept, master["name"].eqNullSafe(kept["name"]), "left_semi")
    medians = rows.groupBy("name", "race_year").agg(
        F.percentile_approx("f_time", 0.5, accuracy).cast("double").alias("med_time"))
    return medians.join(kept, medians["name"].eqNullSafe(kept["name"])).select(
        medians["name"], "race_year", "total_races", "med_time")


def circuit_race_counts(master: DataFrame) -> DataFrame:
    """Distinct races per circuit (name, lat, lng, country)."""
    return master.groupBy("name", "lat", "lng", "country").agg(
        F.count_distinct("raceId").alias("race_count"))


def regional_race_counts(circuit_counts: DataFrame, countries: DataFrame,
                         drop=("Russia",), recode=None) -> DataFrame:
    """Circuit race counts for circuits whose country is in the (recoded) country list.

    The list drops `drop` and recodes `United Kingdom` to `UK`, the spelling the
    circuits table uses; repeated list entries do not multiply rows.
    """
    recode = recode if recode is not None else {"United Kingdom": "UK"}
    names = countries.where(~F.col("country").isin(list(drop)))
    mapped = F.col("country")
    for old, new in recode.items():
        mapped = F.when(F.col("country") == old, F.lit(new)).otherwise(mapped)
    names = names.select(mapped.alias("country"))
    return circuit_counts.join(names, "country", "left_semi").select(
        "name", "lat", "lng", "country", "race_count")


def _ages(master: DataFrame) -> DataFrame:
    return master.select(
        decade("race_year").alias("decade"),
        years_between("dob", "race_date").alias("age"),
    )


def age_by_decade(master: DataFrame) -> DataFrame:
    """Box statistics of race-day age per decade; every master row is one observation."""
    return box_stats(_ages(master), ["decade"], "age")


def approx_age_quartiles_by_decade(master: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and sketch-based quartiles of race-day age per decade."""
    return _ages(master).where(F.col("age").isNotNull()).groupBy("decade").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("age", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    ).select("decade", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
             F.col("_q")[2].alias("q3"))


def drivers_by_decade(master: DataFrame) -> DataFrame:
    """Distinct drivers who raced in each decade."""
    return master.groupBy(decade("race_year").alias("decade")).agg(
        F.count_distinct("driverId").alias("driver_count"))


def approx_drivers_by_decade(master: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct drivers per decade from a mergeable HLL sketch.

    The sketch keeps exact coupons while a decade has few drivers, so small counts
    come out exact; large ones are within about 1% (lgK = 14).
    """
    return master.groupBy(decade("race_year").alias("decade")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("driverId", lg_k)).alias("driver_count"))
