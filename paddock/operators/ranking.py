"""Ranking, top-k and ordered-distinct operators.

None of them ranks a large table inside a single partition: global ranks are
computed on distinct values split by a coarse, order-preserving bucket, and global
top-k thresholds are found with a distributed `orderBy(...).limit(k)` and applied
as a scalar subquery.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.storage import cut_lineage


def bucketed_dense_rank(values: DataFrame, value_col: str, bucket: Column, rank_col: str,
                        descending: bool = False) -> DataFrame:
    """Dense rank of the distinct non-null values of `value_col` over the whole table.

    `bucket` must be a coarse key whose order agrees with the value order (the
    calendar year of a date).  Values are ranked
    inside their bucket and offset by the number of distinct values in earlier
    buckets, so only the small per-bucket table is ordered as a whole.
    Returns (value_col, rank_col).
    """
    distinct = (values.select(F.col(value_col).alias("_v")).where(F.col("_v").isNotNull()).distinct()
                .withColumn("_b", bucket))
    return _rank_in_buckets(distinct, value_col, rank_col, F.desc if descending else F.asc)


def _rank_in_buckets(values: DataFrame, value_col: str, rank_col: str, order: Callable[[str], Column]) -> DataFrame:
    """Dense rank of distinct values `_v` in buckets `_b` whose order agrees with theirs."""
    per_bucket = values.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_bucket.select(
        "_b",
        F.coalesce(
            F.sum("_n").over(Window.orderBy(order("_b")).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    return values.join(offsets, "_b").select(
        F.col("_v").alias(value_col),
        (F.col("_off") + F.dense_rank().over(Window.partitionBy("_b").orderBy(order("_v"))))
        .cast("int").alias(rank_col),
    )


def date_dense_rank(df: DataFrame, date_col: str, rank_col: str) -> DataFrame:
    """Add the dense rank of `date_col` over all rows of `df` (1 = earliest; null stays null).

    Dates are bucketed by calendar year, so the only global ordering is over years.
    """
    ranked = bucketed_dense_rank(df.select(date_col), date_col, F.year(F.col("_v")), rank_col)
    ranked = ranked.withColumnRenamed(date_col, "_d")
    return df.join(ranked, F.col(date_col) == F.col("_d"), "left").drop("_d")


def string_positions(df: DataFrame, col: str, position_col: str = "position") -> DataFrame:
    """Distinct non-null strings of `col` with their 1-based place in binary order.

    The buckets are Spark's range partitions, which are cut where the values lie, so many values with
    the same first letters spread over tasks.  They are materialised once, as each use must see the same cuts.
    """
    values = df.select(F.col(col).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    ranged = cut_lineage(values.repartitionByRange("_v").withColumn("_b", F.spark_partition_id()))
    return _rank_in_buckets(ranged, col, position_col, F.asc)


def kth_largest(df: DataFrame, col: str, k: int, distinct: bool = False) -> Column:
    """Scalar subquery: the k-th largest value of `col` (of its distinct values if asked).

    Null when there are fewer than k values, so callers keep everything then.
    """
    values = df.select(F.col(col).alias("_v")).where(F.col("_v").isNotNull())
    if distinct:
        values = values.distinct()
    top = values.orderBy(F.desc("_v")).limit(k)
    return top.agg(F.when(F.count(F.lit(1)) >= k, F.min("_v")).alias("_kth")).scalar()


def top_k_with_ties(df: DataFrame, col: str, k: int) -> DataFrame:
    """Rows whose `col` is at least the k-th largest value: ties at the boundary stay."""
    threshold = kth_largest(df, col, k)
    return df.where(threshold.isNull() | (F.col(col) >= threshold))


def top_k_distinct(df: DataFrame, col: str, k: int) -> DataFrame:
    """Rows holding one of the k largest distinct values of `col` over the whole table."""
    threshold = kth_largest(df, col, k, distinct=True)
    return df.where(F.col(col).isNotNull() & (threshold.isNull() | (F.col(col) >= threshold)))


def top_k_distinct_per_group(df: DataFrame, keys: list[str], col: str, k: int) -> DataFrame:
    """Rows holding one of the k largest distinct values of `col` within their group."""
    rank = F.dense_rank().over(Window.partitionBy(*keys).orderBy(F.desc_nulls_last(col)))
    return df.withColumn("_rank", rank).where((F.col("_rank") <= k) & F.col(col).isNotNull()).drop("_rank")
