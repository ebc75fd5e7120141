"""Career features for the podium model.

Both feature sets describe a driver's history before some race.  To keep a driver
who enters most races from landing in one task, the per-driver windows never run
over result rows: rows are first aggregated to one row per (driver, race date),
a number bounded by the calendar, and the history median runs over per-date
counts of each finishing position (`percentile` with a frequency), which is exact
and bounded the same way.  Result rows are spread by driver and date, and each task
gets a bounded number of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.columns import years_between
from paddock.operators.aggregates import ratio
from paddock.operators.partitions import spread, task_count

FEATURES = ("med_position", "total_points", "podium_perc", "nr_career_y", "nr_grid")


def _podium(c: str = "positionOrder") -> Column:
    return F.col(c).between(1, 3)


def first_rank_from(master: DataFrame, year: int = 1998) -> Column:
    """Scalar subquery: the smallest race_d_rank whose race date is in `year` or later."""
    return master.where(F.year("race_date") >= year).agg(F.min("race_d_rank")).scalar()


def last_rank(master: DataFrame) -> Column:
    """Scalar subquery: the largest race_d_rank."""
    return master.agg(F.max("race_d_rank")).scalar()


def _as_column(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def training_features(master: DataFrame, cutoff=None) -> DataFrame:
    """One training row per driver from races ranked below the cutoff.

    With the driver's distinct race dates numbered 1..n: history is dates 1..n-2,
    the label is a podium on date n-1, the grid feature comes from date n, and the
    career length runs from date 1 to date n.  Drivers with fewer than 3 dates drop out.
    """
    cutoff = _as_column(cutoff if cutoff is not None else first_rank_from(master))
    tasks = task_count(master)
    rows = spread(master.where(F.col("dob").isNotNull() & (F.col("race_d_rank") < cutoff)), tasks, "driverId", "race_d_rank")
    dates = rows.groupBy("driverId", "race_d_rank").agg(
        F.max("race_date").alias("race_date"),
        F.max("grid").alias("grid"),
        F.max(_podium().cast("int")).alias("podium"),
        F.max("raceId").alias("max_race"),
        F.sum("points").alias("_points"),
        F.count_if(_podium()).alias("_podiums"),
        F.count_distinct("raceId").alias("_races"),
        F.max("forename").alias("forename"),
        F.max("surname").alias("surname"),
    )
    positions = rows.groupBy("driverId", "race_d_rank", "positionOrder").agg(
        F.count(F.lit(1)).alias("_c"))

    # The driver-keyed windows below see calendar-bounded rows, never result rows.  Both number a driver's dates
    # backwards, so that dates 1..n-2 are those from the third on.
    newest_first = Window.partitionBy("driverId").orderBy(F.desc("race_d_rank"))
    back = F.col("_back")
    per_driver = spread(dates, tasks, "driverId").withColumn("_back", F.row_number().over(newest_first)).groupBy(
        "driverId").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("race_date").alias("_first"),
        F.max(F.when(back == 1, F.col("race_date"))).alias("_last"),
        F.max(F.when(back == 1, F.col("grid"))).alias("nr_grid"),
        F.max(F.when(back == 2, F.col("podium"))).alias("nr_podium"),
        F.max(F.when(back == 2, F.col("max_race"))).alias("nr_id"),
        F.sum(F.when(back >= 3, F.col("_points"))).alias("total_points"),
        F.sum(F.when(back >= 3, F.col("_podiums"))).alias("total_podium"),
        F.sum(F.when(back >= 3, F.col("_races"))).alias("_races"),
        F.max("forename").alias("forename"),
        F.max("surname").alias("surname"),
    ).where(F.col("_n") >= 3)
    medians = spread(positions, tasks, "driverId").withColumn("_back", F.dense_rank().over(newest_first)).where(
        back >= 3).groupBy("driverId").agg(F.percentile("positionOrder", 0.5, F.col("_c")).alias("med_position"))
    return (
        per_driver.join(medians, "driverId")
        .select(
            "driverId", "forename", "surname", "med_position", "total_points",
            F.col("total_podium").cast("long").alias("total_podium"),
            ratio("total_podium", "_races").alias("podium_perc"),
            years_between("_first", "_last").alias("nr_career_y"),
            "nr_grid", "nr_id", F.col("nr_podium").cast("int").alias("nr_podium"),
        )
    )


def asof_features(master: DataFrame, first=None, last=None) -> DataFrame:
    """Point-in-time features of every starter of every target race.

    Targets are races whose race_d_rank t is in [first, last].  A driver is scored
    in a target race when one of its rows there has a non-zero grid and it has rows
    on earlier dates; features use only those earlier rows, so later races never
    change a row.  Running totals are windows over per-(driver, date) rows, and the
    history median is a running `percentile` over per-date position counts.
    """
    first = _as_column(first if first is not None else first_rank_from(master))
    last = _as_column(last if last is not None else last_rank(master))
    keys = ["driverId", "race_d_rank"]
    tasks = task_count(master)
    dated = F.col("race_d_rank").isNotNull()  # undated results are no history
    rows = spread(master.where(F.col("dob").isNotNull() & dated), tasks, *keys)

    dates = rows.groupBy("driverId", "race_d_rank").agg(
        F.max("race_date").alias("race_date"),
        F.count(F.lit(1)).alias("_rows"),
        F.sum("points").alias("_points"),
        F.count_if(_podium()).alias("_podiums"),
        F.count_distinct("raceId").alias("_races"),
    )
    before = Window.partitionBy("driverId").orderBy("race_d_rank").rowsBetween(
        Window.unboundedPreceding, -1)
    career = Window.partitionBy("driverId")
    history = spread(dates, tasks, "driverId").select(
        "driverId", "race_d_rank",
        F.sum("_rows").over(before).alias("_hist_rows"),
        F.sum("_points").over(before).alias("total_points"),
        F.sum("_podiums").over(before).alias("total_podium"),
        F.sum("_races").over(before).alias("_hist_races"),
        F.min("race_date").over(career).alias("_first"),
        F.max("race_date").over(before).alias("_last_before"),
    ).where(F.col("race_d_rank").between(first, last) & (F.col("_hist_rows") > 0))

    positions = rows.groupBy("driverId", "race_d_rank", "positionOrder").agg(
        F.count(F.lit(1)).alias("_c"))
    earlier = Window.partitionBy("driverId").orderBy("race_d_rank").rangeBetween(
        Window.unboundedPreceding, -1)
    medians = spread(positions, tasks, "driverId").select(
        "driverId", "race_d_rank",
        F.percentile("positionOrder", 0.5, F.col("_c")).over(earlier).alias("med_position"),
    ).where(F.col("race_d_rank").between(first, last)) \
     .groupBy("driverId", "race_d_rank").agg(F.max("med_position").alias("med_position"))

    targets = rows.where(F.col("race_d_rank").between(first, last)).groupBy(
        "raceId", "driverId", "race_d_rank").agg(
        F.max("grid").alias("nr_grid"),
        F.max(_podium().cast("int")).alias("nr_podium"),
        F.max((F.col("grid") != 0).cast("int")).alias("_starter"),
        F.max("forename").alias("forename"),
        F.max("surname").alias("surname"),
    ).where(F.col("_starter") == 1)

    # A driver's starts outnumber their dates, so the joins are by both.
    return targets.join(spread(history, tasks, *keys), keys).join(spread(medians, tasks, *keys), keys).select(
        "raceId", F.col("race_d_rank").cast("int").alias("nr_id_rank"), "driverId",
        "forename", "surname", "med_position", "total_points",
        F.col("total_podium").cast("long").alias("total_podium"),
        ratio("total_podium", "_hist_races").alias("podium_perc"),
        years_between("_first", "_last_before").alias("nr_career_y"),
        "nr_grid", F.col("nr_podium").cast("int").alias("nr_podium"),
    )


def training_features_aligned(master: DataFrame, cutoff=None) -> DataFrame:
    """Leakage-free training rows: `asof_features` for every race before the cutoff."""
    cutoff = _as_column(cutoff if cutoff is not None else first_rank_from(master))
    return asof_features(master, F.lit(1), cutoff - 1)


def next_race_features(master: DataFrame) -> DataFrame:
    """Features of the next race of every driver with a result in the latest season: their whole career so far.

    The next grid is not known, so `nr_grid` is the largest slot on the latest date with a start from the grid; drivers
    without one are left out.  Races without results have no part in it.
    """
    rows = master.where(F.col("dob").isNotNull() & F.col("race_date").isNotNull())
    season = rows.agg(F.max("race_year")).scalar()
    dates = rows.groupBy("driverId", "race_date").agg(
        F.max("race_year").alias("race_year"), F.max(F.when(F.col("grid") != 0, F.col("grid"))).alias("grid"),
        F.sum("points").alias("points"), F.count_if(_podium()).alias("podiums"), F.count_distinct("raceId").alias("races"),
        F.max("forename").alias("forename"), F.max("surname").alias("surname"))
    careers = dates.groupBy("driverId").agg(
        F.max("forename").alias("forename"), F.max("surname").alias("surname"),
        F.min("race_date").alias("first_race"), F.max("race_date").alias("last_race"), F.max("race_year").alias("race_year"),
        F.sum("points").alias("total_points"), F.sum("podiums").alias("total_podium"), F.sum("races").alias("races"),
        F.max_by("grid", F.when(F.col("grid").isNotNull(), F.col("race_date"))).alias("nr_grid"),
    ).where((F.col("race_year") == season) & F.col("nr_grid").isNotNull())
    medians = rows.groupBy("driverId", "positionOrder").agg(F.count("*").alias("n")).groupBy("driverId").agg(
        F.percentile("positionOrder", 0.5, F.col("n")).alias("med_position"))
    return careers.join(medians, "driverId").select(
        "driverId", "forename", "surname", "last_race", "med_position", "total_points",
        F.col("total_podium").cast("long").alias("total_podium"), ratio("total_podium", "races").alias("podium_perc"),
        years_between("first_race", "last_race").alias("nr_career_y"), "nr_grid")
