"""Separates how good drivers are from how good their cars are."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.storage import cut_lineage


def share_beaten(results: DataFrame) -> DataFrame:
    """(driverId, constructorId, y): the share of the field that each entry beat, in races with two entries or more."""
    field = F.count("*").over(Window.partitionBy("raceId"))
    return results.withColumn("field", field).where("field > 1").select(
        "driverId", "constructorId", ((F.col("field") - F.col("positionOrder")) / (F.col("field") - 1)).alias("y"))


def driver_and_car_strength(results: DataFrame) -> DataFrame:
    """Ratings of drivers and constructors from all results, as the share of the field beaten.

    The share y of an entry is explained by an overall mean m, a part d of its driver and a part c of its constructor.
    They minimise the squared errors plus all d^2 and c^2, which draws those with few entries to the mean.  For
    given m and c the best d of every driver follows from the driver's own entries.  Put into the sum, that leaves a
    system in m and c alone.  Spark sums its matrix over drivers, and it is as large as the table of constructors, which
    does not grow with the results.  So the exact minimum takes no iterations, and no task gathers a driver's entries.
    """
    entries = share_beaten(results)
    pairs = cut_lineage(entries.groupBy("driverId", "constructorId").agg(F.count("*").alias("n"), F.sum("y").alias("y")))
    cars = pairs.groupBy("constructorId").agg(F.sum("n").alias("n"), F.sum("y").alias("y")).orderBy("constructorId").collect()
    names = "kind string, id bigint, entries bigint, rating double"
    if not cars:
        return results.sparkSession.createDataFrame([], names)

    place = F.create_map(*[F.lit(v) for at, car in enumerate(cars) for v in (car.constructorId, at)])
    of_driver = pairs.groupBy("driverId").agg(
        F.sum("n").alias("n"), F.sum("y").alias("y"),
        F.map_from_entries(F.collect_list(F.struct(place[F.col("constructorId")], "n"))).alias("starts"))
    starts = F.transform(F.sequence(F.lit(0), F.lit(len(cars) - 1)), lambda k: F.coalesce(F.try_element_at("starts", k), F.lit(0)))
    row = F.concat(F.array(F.col("n")), starts, F.array("y"))  # entries, those for each constructor, and their shares
    weighted = F.transform(row, lambda v: v / F.sqrt(F.col("n") + 1))
    vectors = MLUtils.convertVectorColumnsFromML(of_driver.select(array_to_vector(weighted).alias("v")), "v")
    explained = RowMatrix(vectors, 0, len(cars) + 2).computeGramianMatrix().toArray()

    n, y = np.array([car.n for car in cars], float), np.array([car.y for car in cars])
    matrix = np.diag(np.r_[n.sum(), n + 1])
    matrix[0, 1:] = matrix[1:, 0] = n
    solved = np.linalg.solve(matrix - explained[:-1, :-1], np.r_[y.sum(), y] - explained[:-1, -1])
    mean, parts = float(solved[0]), solved[1:].tolist()

    rated = results.sparkSession.createDataFrame(
        [("constructor", car.constructorId, car.n, mean + c) for car, c in zip(cars, parts, strict=True)], names)
    part = rated.select(F.col("id").alias("constructorId"), (F.col("rating") - mean).alias("c"))
    left = F.sum(F.col("y") - F.col("n") * (F.col("c") + mean))  # what mean and cars do not explain
    drivers = pairs.join(F.broadcast(part), "constructorId").groupBy(F.col("driverId").alias("id")).agg(
        F.sum("n").alias("entries"), left.alias("left"))
    return drivers.select(F.lit("driver").alias("kind"), "id", "entries",
                          (F.col("left") / (F.col("entries") + 1) + mean).alias("rating")).unionByName(rated)
