"""Exact global positions, running totals and quantiles without a single-partition window.

An unpartitioned window (``row_number().over(Window.orderBy(...))``) moves the whole table
into one task. Here the table is range-sorted across all partitions instead, each row gets
``monotonically_increasing_id`` (partition index in the upper bits, row index within the
partition in the lower 33 bits), and the sorted result is checkpointed so that the
partitioning cannot change if a task is recomputed. The row count of every partition (one
row per partition, a table bounded by the partition count) is collected and prefix-summed on
the driver, and the offsets go back as a literal array, turning local indexes into global
positions without another join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.selection import smallest_values
from shoplens.session import checkpoint_dir

_LOCAL_BITS = 33
_MID = "_sl_mid"
_PART = "_sl_part"


def _sorted_and_fixed(df: DataFrame, order_cols: Sequence[Column | str]) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order_cols).withColumn(_MID, F.monotonically_increasing_id())
    return ordered.checkpoint(eager=True)


def _part() -> Column:
    return F.shiftright(F.col(_MID), _LOCAL_BITS)


def _local() -> Column:
    return F.col(_MID).bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))


def _partition_offsets(fixed: DataFrame, sums: dict[str, Column]) -> tuple[list[int], dict]:
    """Per-partition totals of ``sums`` (and row counts), collected; returns the sorted
    partition indexes and, per total, the exclusive prefix sums and the grand total."""
    rows = (
        fixed.groupBy(_part().alias(_PART))
        .agg(F.count(F.lit(1)).alias("_sl_rows"), *[F.sum(e).alias(n) for n, e in sums.items()])
        .orderBy(_PART)
        .collect()
    )
    parts = [r[_PART] for r in rows]
    out = {}
    for name in ["_sl_rows", *sums]:
        running, prefix = 0, []
        for r in rows:
            prefix.append(running)
            running += r[name] or 0
        out[name] = (prefix, running)
    return parts, out


def _lookup(parts: list[int], values: list) -> Column:
    """The value of the current row's partition, from literal per-partition values."""
    if not parts:
        return F.lit(0)
    by_index = {p: v for p, v in zip(parts, values)}
    dense = [F.lit(by_index.get(i, 0)) for i in range(max(parts) + 1)]
    return F.element_at(F.array(*dense), (_part() + 1).cast("int"))


def positions_and_count(
    df: DataFrame, order_cols: Sequence[Column | str], position_col: str = "position"
) -> tuple[DataFrame, int]:
    """``df`` with the 0-based position of every row in the order ``order_cols``, and the
    number of rows. The order must be total (end it with a unique key) for positions to be
    reproducible."""
    fixed = _sorted_and_fixed(df, order_cols)
    parts, totals = _partition_offsets(fixed, {})
    prefix, n = totals["_sl_rows"]
    positioned = fixed.select(
        *[F.col(c) for c in df.columns],
        (_lookup(parts, prefix) + _local()).cast("bigint").alias(position_col),
    )
    return positioned, n


def with_positions(
    df: DataFrame, order_cols: Sequence[Column | str], position_col: str = "position"
) -> DataFrame:
    """Add the 0-based position of every row in the order ``order_cols``."""
    return positions_and_count(df, order_cols, position_col)[0]


def stacked_positions(
    df: DataFrame, key: str, orderings: dict[str, Column]
) -> tuple[DataFrame, int]:
    """``df`` with its positions under several orderings, computed with one sort.

    ``orderings`` maps an output column to a double sort value (ascending); ties break by
    ``key``, which must be unique. Each row is stacked once per ordering (its other columns
    only on the first copy), the copies are sorted together by (ordering, value, key), and
    folded back to one row per ``key``. Returns that frame and the number of rows of ``df``.
    """
    names = list(orderings)
    others = [c for c in df.columns if c != key]
    copies = F.array(
        *[
            F.struct(
                F.lit(i).alias("_o"),
                expr.cast("double").alias("_v"),
                *[
                    (F.col(c) if i == 0 else F.lit(None).cast(df.schema[c].dataType)).alias(c)
                    for c in others
                ],
            )
            for i, expr in enumerate(orderings.values())
        ]
    )
    stacked = df.select(F.col(key), F.inline(copies))
    positioned, total = positions_and_count(
        stacked, [F.col("_o"), F.col("_v"), F.col(key)], "_pos"
    )
    n = total // max(len(names), 1)
    within = F.col("_pos") - F.col("_o") * F.lit(n)
    folded = positioned.groupBy(key).agg(
        *[F.max(F.when(F.col("_o") == 0, F.col(c))).alias(c) for c in others],
        *[F.max(F.when(F.col("_o") == i, within)).alias(name) for i, name in enumerate(names)],
    )
    return folded.select(*df.columns, *names), n


def with_running_totals(
    df: DataFrame, order_cols: Sequence[Column | str], totals: dict[str, Column]
) -> DataFrame:
    """Add inclusive running sums of each ``totals`` expression in the order ``order_cols``.

    Rows that tie on ``order_cols`` are summed in an arbitrary but fixed order; callers that
    need tie groups summed together aggregate them into one row first.
    """
    inputs = df.select("*", *[expr.alias(f"_sl_in_{name}") for name, expr in totals.items()])
    fixed = _sorted_and_fixed(inputs, order_cols)
    parts, sums = _partition_offsets(
        fixed, {f"_sl_in_{name}": F.col(f"_sl_in_{name}") for name in totals}
    )
    within = Window.partitionBy(_PART).orderBy(_MID).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = fixed.withColumn(_PART, _part()).select(
        "*",
        *[F.sum(f"_sl_in_{name}").over(within).alias(f"_sl_run_{name}") for name in totals],
    )
    return local.select(
        *[F.col(c) for c in df.columns],
        *[
            (_lookup(parts, sums[f"_sl_in_{name}"][0]) + F.col(f"_sl_run_{name}")).alias(name)
            for name in totals
        ],
    )


def ntile_of_position(position: Column, n_rows: Column, tiles: int) -> Column:
    """Tile number (1-based) of 0-based ``position`` among ``n_rows`` rows cut into ``tiles``.

    The first ``n_rows mod tiles`` tiles hold one row more than the others, as NTILE does.
    """
    q = F.floor(n_rows / F.lit(tiles)).cast("bigint")
    r = (n_rows - q * F.lit(tiles)).cast("bigint")
    big = r * (q + 1)
    safe_q = F.greatest(q, F.lit(1))
    return (
        F.when(position < big, F.floor(position / (q + 1)) + 1)
        .otherwise(r + F.floor((position - big) / safe_q) + 1)
        .cast("bigint")
    )


def exact_quantiles_many(
    df: DataFrame, columns: Sequence[str], probs: Sequence[float]
) -> dict[str, dict[float, float | None]]:
    """Quantiles of several columns, found together without a sort: ``{column: {p: value}}``.

    Each column's quantiles ignore its nulls and interpolate linearly between the order
    statistics around position ``p * (n - 1)``. ``df`` is read several times, so store it first
    if it is costly to compute.
    """
    stacked = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(i).alias("group"), F.col(c).cast("double").alias("value"))
                    for i, c in enumerate(columns)
                ]
            )
        )
    ).where(F.col("value").isNotNull())
    sizes = {}

    def around(n: int) -> set[int]:
        return {i for p in probs for i in _neighbours(p, n)[:2]}

    found = smallest_values(stacked, around, sizes)
    out: dict[str, dict[float, float | None]] = {name: dict.fromkeys(probs) for name in columns}
    for i, name in enumerate(columns):
        for p in probs if i in found else ():
            low, high, part = _neighbours(p, sizes[i])
            first, second = found[i][low].value, found[i][high].value
            out[name][p] = first + part * (second - first) if part else first
    return out


def _neighbours(p: float, n: int) -> tuple[int, int, float]:
    """The two ranks around quantile ``p`` of ``n`` values, and how far it lies between them."""
    exact = p * (n - 1)
    low = int(exact)
    return low, min(low + 1, n - 1), exact - low


def exact_quantiles(df: DataFrame, value_col: str, probs: Sequence[float]) -> dict[float, float]:
    """Quantiles of ``value_col`` (nulls ignored) by linear interpolation between order
    statistics at position ``p * (n - 1)``. Returns ``{p: value}``; ``None`` values when empty.
    """
    return exact_quantiles_many(df, [value_col], probs)[value_col]
