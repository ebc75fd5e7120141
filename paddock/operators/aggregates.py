"""Aggregates with the null rules and statistics the reports need."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.quantiles import quantiles_from_counts, value_counts
from paddock.storage import cut_lineage


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_sum(c) -> Column:
    """Sum that is null as soon as one input is null (an all-null or empty group too)."""
    c = _col(c)
    return F.when(F.count(c) == F.count(F.lit(1)), F.sum(c))


def strict_min(c) -> Column:
    """Minimum that is null as soon as one input is null."""
    c = _col(c)
    return F.when(F.count(c) == F.count(F.lit(1)), F.min(c))


def count_if(cond: Column) -> Column:
    """Rows where `cond` is true; a null condition counts as false."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def count_distinct_values(c) -> Column:
    """Distinct values of a column in a group, counting null as one more value."""
    c = _col(c)
    return F.count_distinct(c) + F.max(c.isNull().cast("int"))


def ratio(num, den) -> Column:
    """num / den as a double; null when the denominator is zero or null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def share_of_total(df: DataFrame, count_col: str, share_col: str = "share",
                   keys: list[str] | None = None) -> DataFrame:
    """Each row's count over the sum of counts of its group (or of the whole table).

    Meant for already-aggregated tables with few rows per group; the whole-table
    total is a scalar subquery, so no window gathers the table into one partition.
    """
    if keys:
        total = F.sum(count_col).over(Window.partitionBy(*keys))
    else:
        total = df.agg(F.sum(count_col)).scalar()
    return df.withColumn(share_col, ratio(F.col(count_col), total))


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on `keys` where null matches null; the key columns of `left` survive."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b,
                  [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]) if keys else F.lit(True)
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def box_stats(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Box-plot statistics of `value` per group over its non-null values.

    Quartiles interpolate linearly between order statistics (position 1+(n-1)p);
    the lower whisker is the smallest value >= q1 - 1.5 IQR, the upper the largest
    value <= q3 + 1.5 IQR, and `outliers` counts values beyond the whiskers.  The
    quartiles come from the bucketed exact-quantile operator, so no group is held in
    one task.  Everything derives from one (group, value, count) aggregate,
    materialised once in the shared checkpoint folder, so the input is read once;
    the whiskers join the quartiles (one row per group) back to those counts.
    """
    counts = cut_lineage(value_counts(df, keys, value))
    quartiles = quantiles_from_counts(counts, keys, [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    fences = quartiles.select(
        *keys,
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"),
    )
    inside = (F.col("_x") >= F.col("_lo")) & (F.col("_x") <= F.col("_hi"))
    whiskers = null_safe_join(counts, fences, keys).groupBy(*keys).agg(
        F.min(F.when(inside, F.col("_x"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("_x"))).alias("upper_whisker"),
        F.coalesce(F.sum(F.when(~inside, F.col("_c"))), F.lit(0)).cast("long").alias("outliers"),
    )
    return null_safe_join(quartiles, whiskers, keys).select(
        *keys, F.col("n").cast("long").alias("n"), "lower_whisker", "q1", "median", "q3",
        "upper_whisker", "outliers",
    )


def running_sum_strict(value: Column, partition_by: list[str], order_by: list) -> Column:
    """Running sum in order that becomes null from the first null input onward."""
    window = Window.partitionBy(*partition_by).orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    seen_null = F.max(value.isNull().cast("int")).over(window)
    return F.when(seen_null == 0, F.sum(value).over(window))
