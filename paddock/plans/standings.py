"""Championship standings, rebuilt from the results after every race date of each season."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def championship_standings(results: DataFrame, races: DataFrame) -> DataFrame:
    """Points, wins and position of every driver and constructor after each race date of a season.

    An id appears from its first entry of the season on, also on dates without one.  Equal points are
    separated by wins; full ties share a position.  Entries are summed per date first, so histories hold
    at most one row per day of the year, and each total is then repeated until the id's next date.
    """
    entries = results.join(
        races.where(F.col("year").isNotNull() & F.col("date").isNotNull())
        .select("raceId", "year", F.col("date").alias("race_date")), "raceId")
    entered = F.explode(F.array(
        F.struct(F.lit("driver").alias("kind"), F.col("driverId").alias("id")),
        F.struct(F.lit("constructor").alias("kind"), F.col("constructorId").alias("id")),
    )).alias("_e")
    daily = entries.select("year", "race_date", "points", "position", entered).groupBy(
        "_e.kind", "year", "_e.id", "race_date").agg(
        F.sum("points").alias("_points"), F.count_if(F.col("position") == 1).alias("_wins"))

    season = Window.partitionBy("kind", "year", "id").orderBy("race_date")
    totals = daily.select(
        "kind", "year", "id", F.col("race_date").alias("_from"),
        F.lead("race_date").over(season).alias("_until"),
        F.round(F.coalesce(F.sum("_points").over(season), F.lit(0.0)), 2).alias("points"),
        F.sum("_wins").over(season).alias("wins"))
    calendar = entries.groupBy("year").agg(F.collect_set("race_date").alias("_dates"))
    lasting = F.filter("_dates", lambda d: (d >= F.col("_from"))
                       & (F.col("_until").isNull() | (d < F.col("_until"))))
    table = totals.join(calendar, "year").withColumn("race_date", F.explode(lasting))

    order = Window.partitionBy("kind", "year", "race_date").orderBy(F.desc("points"), F.desc("wins"))
    return table.select("kind", "year", "race_date", "id", "points", "wins",
                        F.rank().over(order).cast("int").alias("position"))
