"""The k-th smallest values of a table without sorting it.

The range that holds a wanted value is cut into bins, the values of each bin are counted, and the
bin with the wanted rank becomes the next range, shrunk to the values it really holds. A range of
one value is the answer. Each pass is one aggregation that is combined before its shuffle, so
neither a common value nor a large group meets in one task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: bins of a range; each pass brings at most this many rows per wanted value to the driver
BINS = 4096


class Ranked(NamedTuple):
    """A value found by its rank, and how many values of its group are smaller."""

    value: float
    smaller: int


def _bin(value: Column, low: Column, high: Column) -> Column:
    """Bin of a value between ``low`` and ``high``: never lower for a larger value, 0 for ``low``
    and the last one for ``high``."""
    infinity = float("inf")
    even = F.least(F.floor((value - low) / (high - low) * BINS), F.lit(BINS - 1))
    # ranges too wide for a double are first cut into negative, positive, infinite and NaN values
    coarse = (
        F.when(F.isnan(value), 4)
        .when(value == infinity, 3)
        .when(value >= 0, 2)
        .when(value > -infinity, 1)
        .otherwise(0)
    )
    return F.when(high - low < infinity, even).otherwise(coarse.cast("bigint"))


def _single(low: float, high: float) -> bool:
    return low == high or math.isnan(low)


def smallest_values(
    values: DataFrame, ranks: Callable[[int], Iterable[int]], sizes: dict[Any, int] | None = None
) -> dict[Any, dict[int, Ranked]]:
    """For each group of ``values``, the values at the wanted ranks: ``{group: {rank: Ranked}}``.

    ``values`` has the columns ``group`` (few different ones; null is one of them) and ``value``
    (double, not null, NaN being the largest). ``ranks`` gives the wanted ranks, from 0, of a group
    of n values; the sizes of the groups are put into ``sizes``. The table is read once per pass, usually three or four times, so store it first
    if it is costly to compute.
    """
    summary = F.count(F.lit(1)).alias("n"), F.min("value").alias("low"), F.max("value").alias("high")
    found, open_ranges = {}, {}
    for row in values.groupBy("group").agg(*summary).collect():
        found[row["group"]] = {}
        if sizes is not None:
            sizes[row["group"]] = row["n"]
        for rank in ranks(row["n"]):
            open_ranges[row["group"], rank] = row["low"], row["high"], 0

    while True:
        for (group, rank), (low, high, smaller) in list(open_ranges.items()):
            if _single(low, high):
                found[group][rank] = Ranked(low, smaller)
                del open_ranges[group, rank]
        if not open_ranges:
            return found
        cuts = list({(group, *kept) for (group, _), kept in open_ranges.items()})
        counted = _counted_bins(values, cuts, summary)
        for (group, rank), kept in open_ranges.items():
            smaller = kept[2]
            for n, low, high in counted[cuts.index((group, *kept))]:
                if rank < smaller + n:
                    open_ranges[group, rank] = low, high, smaller
                    break
                smaller += n


def _counted_bins(values: DataFrame, cuts: list[tuple], summary: tuple[Column, ...]) -> list[list[tuple]]:
    """Count, smallest and largest value of each filled bin, in order, for each range of ``cuts``."""
    kind = values.schema["group"].dataType
    ranges = [
        F.struct(F.lit(i).alias("cut"), F.lit(group).cast(kind).alias("of"), F.lit(low).alias("from"), F.lit(high).alias("to"))
        for i, (group, low, high, _) in enumerate(cuts)
    ]
    # one row per wanted value, so it may go to every task
    wanted = F.broadcast(values.sparkSession.range(1).select(F.inline(F.array(*ranges))))
    within = F.col("group").eqNullSafe(F.col("of")) & F.col("value").between(F.col("from"), F.col("to"))
    binned = values.join(wanted, within).withColumn("bin", _bin(F.col("value"), F.col("from"), F.col("to")))
    counted = [[] for _ in cuts]
    for row in sorted(binned.groupBy("cut", "bin").agg(*summary).collect(), key=lambda r: (r["cut"], r["bin"])):
        counted[row["cut"]].append((row["n"], row["low"], row["high"]))
    return counted
