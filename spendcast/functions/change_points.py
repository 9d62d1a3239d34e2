"""Months in which a series moves to a lasting new level."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: The least months of a level, and the cost of a cut in variances of a month times ``ln(n)``.
LEAST_MONTHS, CUT_COST = 3, 3.0
#: Divisions closer than this are equal; the one with fewer cuts counts.
TIE = 1e-9


def level_starts(values: np.ndarray) -> list[int]:
    """Positions at which new levels of ``values`` begin, in the best division of the series.

    On a log scale, the best division has the least squared deviations from the levels'
    means plus a price for each cut. The price follows the series' own month-on-month
    variance, so noise makes no levels. Dynamic programming finds, for each number of cuts and
    each end, the best last cut; as one more cut has a price of its own, it stops when no
    division with so many cuts could be better.
    """
    n = len(values)
    if n < 2 * LEAST_MONTHS:
        return []
    z = np.log1p(values)
    price = CUT_COST * ((np.diff(z) ** 2).sum() / (2 * (n - 1))) * np.log(n)
    z = z - z.mean()  # smaller sums, less rounding
    sums, squares = (np.concatenate(([0.0], np.cumsum(x))) for x in (z, z * z))
    first, last = np.arange(n)[:, None], np.arange(1, n + 1)
    length = last - first
    with np.errstate(divide="ignore", invalid="ignore"):
        spread = squares[last] - squares[first] - (sums[last] - sums[first]) ** 2 / length
    spread = np.where(length >= LEAST_MONTHS, np.maximum(spread, 0.0), np.inf)  # of months first .. last - 1
    best = [spread[0]]  # by the number of cuts: the least deviations of the months up to each end
    chosen: list[np.ndarray] = []
    while len(best) < n // LEAST_MONTHS and price * len(best) < best[0][-1] + TIE:
        through = best[-1][:-1, None] + spread[1:]
        chosen.append(through.argmin(axis=0))
        best.append(through.min(axis=0))
    totals = np.array([ends[-1] + price * cuts for cuts, ends in enumerate(best)])
    cuts, end, starts = int(np.flatnonzero(totals <= totals.min() + TIE)[0]), n - 1, []
    for choice in reversed(chosen[:cuts]):
        end = int(choice[end])
        starts.append(end + 1)
    return starts[::-1]


def levels(values: Column) -> Column:
    """``level_starts`` of each array of amounts of 0 or more."""
    found = F.arrow_udf(lambda rows: pa.array([level_starts(np.array(row.as_py(), float)) for row in rows], pa.list_(pa.int32())), "array<int>")
    return found(values)
