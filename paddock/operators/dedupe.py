"""Reduce a delivery feed to its current rows.

Feeds such as lap times and pit stops are delivered more than once: exact copies,
and corrected re-deliveries with a later `loaded_at`.  The current row of a key is
the one with the latest `loaded_at`; copies of it count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_rows(df: DataFrame, keys: list[str], order_col: str = "loaded_at",
                values: list[str] | None = None) -> DataFrame:
    """One row per key: the values of the row with the largest `order_col`.

    Written as a grouped `max_by` per column, so Spark combines copies on the map
    side before the shuffle.  Rows sharing a key and `order_col` must be copies.
    """
    if values is None:
        values = [c for c in df.columns if c not in keys and c != order_col]
    return df.groupBy(*keys).agg(
        *[F.max_by(c, order_col).alias(c) for c in values],
        F.max(order_col).alias(order_col),
    )


def valid_laps(lap_times: DataFrame, values=("position", "time", "milliseconds")) -> DataFrame:
    """Current lap rows: one per (raceId, driverId, lap), the latest delivered."""
    return latest_rows(lap_times, ["raceId", "driverId", "lap"], "loaded_at", list(values))


def valid_stops(pit_stops: DataFrame,
                values=("lap", "time", "duration", "milliseconds")) -> DataFrame:
    """Current pit stop rows: one per (raceId, driverId, stop), the latest delivered."""
    return latest_rows(pit_stops, ["raceId", "driverId", "stop"], "loaded_at", list(values))
