"""Cell corrections supplied as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def patch_cells(df: DataFrame, key: str, patches: DataFrame) -> DataFrame:
    """Overwrite single cells from a corrections table keyed like `df`.

    `patches` holds `key` and any of `df`'s columns; a non-null correction replaces
    the cell, a null leaves it.  The corrections are supplied by the caller, so their
    size is unknown here: the join strategy is left to the size-checked planner,
    which broadcasts them when they are measured small.  Each key should appear at
    most once in the corrections.
    """
    fixed = [c for c in patches.columns if c != key and c in df.columns]
    renamed = patches.select(F.col(key), *[F.col(c).alias(f"_fix_{c}") for c in fixed])
    joined = df.join(renamed, key, "left")
    return joined.select(*[
        F.coalesce(F.col(f"_fix_{c}"), F.col(c)).alias(c) if c in fixed else F.col(c)
        for c in df.columns
    ])
