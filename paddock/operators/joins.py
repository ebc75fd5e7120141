"""Joins of rows to values of their group, where a few groups may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A group is joined by broadcast from one part in this many of all rows on, so there are at most this many of them.
PARTS = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """`rows` with the columns of their group, for groups given once for each `key` with their `size` in rows.

    Large groups are broadcast, which is bounded by `PARTS` rows, and their rows stay where they are.  All other
    rows meet their group in a shuffle, where no key brings more than one part in `PARTS` of the table.  Rows
    without a group are left out.  Both tables are read twice, so they should be written or cheap to compute.
    """
    total = groups.agg(F.coalesce(F.sum(size), F.lit(0)).cast("long")).scalar()
    large = F.col(size) * PARTS >= total
    hot, others = F.broadcast(groups.where(large)), groups.where(~large)
    spread = rows.join(hot.select(key), key, "left_anti").join(others, key)
    return rows.join(hot, key).unionByName(spread)
