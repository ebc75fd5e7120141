"""Exact quantiles per group without holding a group's values in one task.

Spark's exact `percentile` merges every distinct value of a group into one
in-memory map, so a hot group (the busiest circuit's race times, a decade of
ages) would have to fit in a single task.  Here each group is cut into
order-preserving buckets whose bounds come from a mergeable quantile sketch; bucket
sizes are counted, the bucket holding each target rank is found from the running
counts, and only the values of those buckets are ordered, per bucket.  The result
is exact: the sketch only decides where the cuts fall, never the answer.

Quantiles interpolate linearly between order statistics at position 1 + (n - 1) p,
like `percentile` and the usual "type 7" definition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.storage import cut_lineage


def _join(left: DataFrame, right: DataFrame, cols: list[str], how: str = "inner") -> DataFrame:
    """Null-safe join on `cols`.  The right side's key columns are renamed first, so
    frames derived from one another never meet in an ambiguous self-join."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols],
                           *[c for c in right.columns if c not in cols])
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(renamed[f"_r_{c}"]) for c in cols], F.lit(True))
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined
    return joined.drop(*[f"_r_{c}" for c in cols])


def value_counts(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """(keys, _x, _c): each group's distinct non-null values with their multiplicity.

    The single pass over the input that every quantile and box statistic builds on;
    map-side partial aggregation shrinks repeated values before the shuffle.
    """
    rows = df.select(*keys, F.col(value).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    return rows.groupBy(*keys, "_x").agg(F.count(F.lit(1)).alias("_c"))


def exact_quantiles(df: DataFrame, keys: list[str], value: str, probs: list[float],
                    names: list[str] | None = None, buckets: int = 128,
                    accuracy: int = 10_000) -> DataFrame:
    """Per group: `n` (non-null values) and one column per probability.

    With no `keys` the whole table is one group; it is still cut into buckets, so
    the ordering work spreads over tasks.  Groups without a non-null value do not
    appear.  `buckets` sets how finely each
    group is cut; the largest ordered piece is about 1/buckets of a group's
    distinct values.  The value counts are read by several branches of the plan, so
    they are materialised once in the shared checkpoint folder.
    """
    counts = cut_lineage(value_counts(df, keys, value))
    return quantiles_from_counts(counts, keys, probs, names, buckets, accuracy)


def quantiles_from_counts(counts: DataFrame, keys: list[str], probs: list[float],
                          names: list[str] | None = None, buckets: int = 128,
                          accuracy: int = 10_000) -> DataFrame:
    """`exact_quantiles` over the output of `value_counts`.

    Bucket cuts are sketched over the distinct values, which is what bounds the
    size of each ordered piece.
    """
    names = names or [f"q{i}" for i in range(len(probs))]
    cuts = [i / buckets for i in range(1, buckets)]
    groups = counts.groupBy(*keys).agg(
        F.sum("_c").alias("n"),
        F.percentile_approx("_x", cuts, accuracy).alias("_cuts"),
    )
    bucketed = _join(counts, groups.select(*keys, "_cuts"), keys).select(
        *keys, "_x", "_c", F.size(F.filter("_cuts", lambda b: b < F.col("_x"))).alias("_b"))

    per_bucket = bucketed.groupBy(*keys, "_b").agg(F.sum("_c").alias("_bc"))
    upto = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_bucket = per_bucket.withColumn("_hi", F.sum("_bc").over(upto)).withColumn(
        "_lo", F.col("_hi") - F.col("_bc"))

    # Two order statistics per probability: ranks floor and ceil of 1 + (n - 1) p.
    wanted = F.explode(F.array(*[
        F.struct(F.lit(i).alias("_i"), F.lit(side).alias("_side"),
                 (F.floor if side == "lo" else F.ceil)(1 + (F.col("n") - 1) * p).cast("long").alias("_k"))
        for i, p in enumerate(probs) for side in ("lo", "hi")
    ])).alias("_t")
    targets = groups.select(*keys, wanted).select(*keys, "_t._i", "_t._side", "_t._k")
    located = _join(targets, per_bucket, keys).where(
        (F.col("_lo") < F.col("_k")) & (F.col("_k") <= F.col("_hi"))).select(*keys, "_i", "_side", "_k", "_b", "_lo")

    needed = located.select(*keys, "_b").distinct()
    inside = _join(bucketed, needed, keys + ["_b"], "left_semi")
    within = Window.partitionBy(*keys, "_b").orderBy("_x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = inside.withColumn("_ci", F.sum("_c").over(within)).withColumn("_cl", F.col("_ci") - F.col("_c"))
    picked = _join(located, inside.select(*keys, "_b", "_x", "_ci", "_cl"), keys + ["_b"]).where(
        (F.col("_cl") < F.col("_k") - F.col("_lo")) & (F.col("_k") - F.col("_lo") <= F.col("_ci")))

    stats = picked.groupBy(*keys).agg(*[
        F.max(F.when((F.col("_i") == i) & (F.col("_side") == side), F.col("_x"))).alias(f"_{side}{i}")
        for i in range(len(probs)) for side in ("lo", "hi")
    ])
    out = _join(groups.select(*keys, "n"), stats, keys)
    for i, (p, name) in enumerate(zip(probs, names)):
        pos = 1 + (F.col("n") - 1) * p
        frac = pos - F.floor(pos)
        out = out.withColumn(name, F.col(f"_lo{i}") + frac * (F.col(f"_hi{i}") - F.col(f"_lo{i}")))
    return out.select(*keys, F.col("n").cast("long").alias("n"), *names)
