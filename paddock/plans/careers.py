"""How long cars kept running, and which drivers can be compared through shared team-mates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.graphs import connected_components, steps_from
from paddock.storage import cut_lineage


def retirement_curves(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per decade and constructor: the estimated chance of a car to get beyond each number of laps at which one retired.

    Cars that finished, or stopped for another reason, count as running up to their last lap and then drop out of
    the estimate.  Entries are counted for each number of laps before they meet, so a large constructor is no burden.
    """
    year = F.col("year")
    decades = races.select("raceId", (year - F.pmod(year, F.lit(10))).cast("int").alias("decade"))
    laps = results.join(decades, "raceId").groupBy("decade", "constructorId", "laps").agg(
        F.count("*").alias("cars"), F.count_if(F.col("positionText") == "R").alias("retired"))
    team = Window.partitionBy("decade", "constructorId").orderBy("laps")
    risks = laps.withColumn("at_risk", F.sum("cars").over(team.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    kept = F.product(1 - F.col("retired") / F.col("at_risk"))
    return risks.where("retired > 0").select(
        "decade", "constructorId", "laps", "at_risk", "retired", kept.over(team).alias("running"))


def teammate_chains(results: DataFrame, start: int | None = None) -> DataFrame:
    """Per driver: the number of team-mates, the steps from `start` by way of team-mates, and the group they connect.

    Team-mates drove for one constructor in the same race.  `start` is by default the driver with the most entries, the
    smallest id on ties.  `links` is null for drivers whom no chain reaches, and a group is named by its smallest id.
    """
    if start is None:
        top = results.groupBy("driverId").count().orderBy(F.desc("count"), "driverId").first()
        start = top.driverId if top else -1
    team = results.groupBy("raceId", "constructorId").agg(F.collect_set("driverId").alias("team")).where(F.size("team") > 1)
    pairs = team.select("team", F.explode("team").alias("a")).select("a", F.explode("team").alias("b"))
    links = cut_lineage(pairs.where("a <> b").distinct())
    mates = links.groupBy(F.col("a").alias("driverId")).agg(F.count("*").alias("team_mates"))
    steps = steps_from(start, links).withColumnsRenamed({"node": "driverId", "steps": "links"})
    groups = connected_components(links).withColumnsRenamed({"node": "driverId", "component": "group_id"})
    drivers = results.select("driverId").distinct()
    return drivers.join(mates, "driverId", "left").join(steps, "driverId", "left").join(groups, "driverId", "left").select(
        "driverId", F.coalesce("team_mates", F.lit(0)).cast("long").alias("team_mates"), "links",
        F.coalesce("group_id", "driverId").alias("group_id"))
