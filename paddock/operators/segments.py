"""Cuts series of numbers into stretches of a steady level."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import batched
from statistics import median

import numpy as np

#: Series that are cut side by side; their arrays then fit a processor's cache.
SIDE_BY_SIDE = 256


def steady_stretches(values: Sequence[int], penalty: int) -> list[tuple[int, float]]:
    """(number of values, median) of each stretch in the cheapest cut of the series.

    A cut costs `penalty` for every stretch, and for every value its distance to the median of its stretch.  Of equally
    cheap cuts, the one with fewer stretches counts, then the one whose last stretch starts earliest, and so on backwards.
    """
    return next(steady_stretches_of_each([values], penalty))


def steady_stretches_of_each(series: Sequence[Sequence[int]], penalty: int) -> Iterator[list[tuple[int, float]]]:
    """`steady_stretches` of every series, for whole numbers and series as short as the laps of a race."""
    for block in batched(series, SIDE_BY_SIDE):
        starts = _last_starts(block, penalty)
        for values, start_of_last in zip(block, starts, strict=True):
            found, end = [], len(values)
            while end:
                start = start_of_last[end]
                found.append((end - start, float(median(values[start:end]))))
                end = start
            yield found[::-1]


def _last_starts(block: Sequence[Sequence[int]], penalty: int) -> list[list[int]]:
    """For each series and number j: where the last stretch starts in the cheapest cut of the first j values.

    A median is a value of the series (or as cheap as one), so each value is tried as the level of the last stretch.
    With every new value, a level's stretch either goes on or starts anew after the cheapest cut so far.
    """
    longest = max(map(len, block))
    unit = longest + 1
    # One number, cost * unit^2 + stretches * unit + start of the last one, orders the cuts.
    most = (max((abs(v) for one in block for v in one), default=0) * 2 + penalty) * unit ** 3
    values = np.zeros((len(block), longest), np.int64 if most < 2 ** 62 else object)
    for row, one in zip(values, block, strict=True):
        row[:len(one)] = one
    values *= unit ** 2
    cuts = np.full_like(values, most * 2 if values.dtype == object else 2 ** 62)  # by level of the last stretch
    cheapest = np.zeros((len(block), 1), values.dtype)
    found = np.zeros((len(block), unit), np.int64)
    for j in range(longest):
        anew = cheapest - cheapest % unit + (penalty * unit ** 2 + unit + j)
        np.minimum(cuts, anew, out=cuts)
        distance = values - values[:, j:j + 1]
        cuts += np.abs(distance, out=distance)
        cheapest = cuts.min(axis=1, keepdims=True)
        found[:, j + 1] = cheapest[:, 0] % unit
    return found.tolist()
