"""Skew-resistant running totals, trailing totals, ranks and as-of joins.

A plain window sorts all rows of a key in one task. These operators split each key's rows into
blocks along the sort order and pre-aggregate each block to one row. The per-key window runs only
over those partial aggregates, and its result is prepended to each block as one carry-in row.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dense_rank,
    desc,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    signum,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.window import WindowSpec

from wardflow.functions.times import (
    DAY,
    MICROSECOND,
    MINUTE,
    to_micros,
    period_number,
    shift,
)
from wardflow.operators.sizing import is_broadcastable
from wardflow.operators.unions import concatenate

# Block widths that split a key's timeline into a few thousand blocks.
STAY_BLOCK_WIDTH = 5 * MINUTE
MULTI_YEAR_BLOCK_WIDTH = DAY
# Log-scale blocks for positions of any magnitude: 256 blocks per power of two.
BY_MAGNITUDE = None


@dataclass(frozen=True)
class Total:
    """An aggregate that ignores nulls and can be computed by merging partial results."""

    of: Column
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]

    @classmethod
    def sum(cls, column: Column) -> "Total":
        """Create a sum aggregate over `column`."""
        return cls(
            column, F.sum, lambda left, right: coalesce(left + right, left, right)
        )

    @classmethod
    def min(cls, column: Column) -> "Total":
        """Create a minimum aggregate over `column`."""
        return cls(column, F.min, least)

    @classmethod
    def max(cls, column: Column) -> "Total":
        """Create a maximum aggregate over `column`."""
        return cls(column, F.max, greatest)


Totals = Mapping[str, Total]


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    block_width: float | timedelta | None,
    totals: Totals,
    exclusive: bool = False,
) -> DataFrame:
    """Add cumulative aggregates per key, up to and including each row's numeric `position`.

    Positions must be non-null, and in microseconds if `block_width` is a timedelta. With
    `exclusive`, which requires integer positions, only strictly earlier rows are included. Negate
    the position to accumulate in descending order.
    """
    prepared = df.withColumns({"_at": position, **_aggregate_inputs(totals)})
    running_window = Window.orderBy("_at").rangeBetween(
        Window.unboundedPreceding, -1 if exclusive else 0
    )
    if keys and is_broadcastable(df):
        return prepared.withColumns(
            _window_aggregates(totals, running_window.partitionBy(*keys))
        ).drop("_at")

    with_blocks = prepared.withColumn("_block", _block_number(col("_at"), block_width))
    carry_in = _aggregate_preceding_blocks(
        with_blocks, keys, totals, Window.unboundedPreceding
    )
    return (
        concatenate(with_blocks.withColumn("_own", lit(True)), carry_in)
        .withColumns(
            _window_aggregates(totals, running_window.partitionBy("_block", *keys))
        )
        .filter("_own")
        .drop("_at", "_block", "_own")
    )


def with_trailing_totals(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    span: timedelta,
    totals: Totals,
    block_width: timedelta = STAY_BLOCK_WIDTH,
) -> DataFrame:
    """Add rolling aggregates per key over (time - span, time]. `time_col` must be non-null.

    A sliding window frame is re-aggregated for every row, which is quadratic on dense data.
    Instead, each window is split into a prefix of the current block, the full blocks before it and
    a suffix (tail) of the oldest block. A copy of each row, shifted forward by one span, brings
    that tail into the block that needs it. No subtraction is used, so sums keep their precision.
    If `block_width` equals `span`, there are no full blocks in between, and input that is already
    partitioned by key needs no shuffle.
    """
    num_blocks, remainder = divmod(span, block_width)
    if num_blocks < 1 or remainder:
        raise ValueError(
            f"a span of {span} is not a whole number of blocks of {block_width}"
        )
    with_blocks = df.withColumns(
        {"_block": period_number(time_col, block_width), **_aggregate_inputs(totals)}
    )
    exploded = with_blocks.withColumn(
        "_tail", expr("explode(array(false, true))")
    ).withColumns(
        {
            "_block": expr(f"_block + if(_tail, {num_blocks}, 0)"),
            time_col: when(col("_tail"), shift(time_col, span - MICROSECOND)).otherwise(
                col(time_col)
            ),
        }
    )
    block_window = Window.partitionBy("_block", *keys)
    reverse_window = block_window.orderBy(desc(time_col))
    tail_totals = {
        f"_tail_{name}": total.aggregate(expr(f"if(_tail, {name}, NULL)")).over(
            reverse_window
        )
        for name, total in totals.items()
    }
    combined_totals = {
        name: total.combine(col(name), col(f"_tail_{name}"))
        for name, total in totals.items()
    }
    if num_blocks > 1:
        exploded = concatenate(
            exploded,
            _aggregate_preceding_blocks(with_blocks, keys, totals, 1 - num_blocks),
        )
    return (
        exploded.withColumns(tail_totals)
        .filter("_tail IS NOT TRUE")
        .withColumns(_window_aggregates(totals, block_window.orderBy(time_col)))
        .filter("NOT _tail")
        .withColumns(combined_totals)
        .drop("_block", "_tail", *tail_totals)
    )


def as_of_join(
    probes: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    probe_at: Column,
    candidate_at: Column,
    block_width: float | timedelta,
    forward: bool = False,
    output_col: str = "match",
) -> DataFrame:
    """Join each probe by key to the nearest candidate at or before it (`forward`: at or after).

    The match is a struct of the position `at` and the candidate's non-key columns, or null. Ties
    on position are broken by those columns: the largest is chosen, or the smallest if `forward`.
    """
    payload_cols = [column for column in candidates.columns if column not in keys]
    candidate_rows = candidates.select(
        *keys,
        candidate_at.alias("_position"),
        struct(candidate_at.alias("at"), *payload_cols).alias(output_col),
    )
    probe_rows = probes.withColumns({"_position": probe_at, "_probe": lit(True)})
    unioned = concatenate(probe_rows, candidate_rows.filter("_position IS NOT NULL"))
    position = col("_position")
    nearest = Total.max(col(output_col))
    if forward:
        position = -position
        nearest = Total.min(col(output_col))
    matched = with_running_totals(
        unioned, keys, position, block_width, {output_col: nearest}
    )
    return matched.filter("_probe").drop("_position", "_probe")


def with_dense_rank(
    df: DataFrame, keys: Sequence[str], time_col: str, output_col: str
) -> DataFrame:
    """Add the 1-based dense rank of `time_col` within each key.

    Keys and times must not be null.
    """
    if is_broadcastable(df):
        rank = dense_rank().over(Window.partitionBy(*keys).orderBy(time_col))
        return df.withColumn(output_col, rank.cast("long"))
    distinct_times = df.select(*keys, time_col).distinct()
    running_count = {output_col: Total.sum(lit(1))}
    ranks = with_running_totals(
        distinct_times,
        keys,
        unix_micros(time_col),
        MULTI_YEAR_BLOCK_WIDTH,
        running_count,
    )
    return df.join(ranks, [*keys, time_col]).select(*df.columns, output_col)


def _block_number(position: Column, width: float | timedelta | None) -> Column:
    if width is BY_MAGNITUDE:
        biased_exponent = coalesce(log2(F.abs(position)) + 1075, lit(0))
        return floor(signum(position) * biased_exponent * 256)
    return floor(
        position / (to_micros(width) if isinstance(width, timedelta) else width)
    )


def _aggregate_inputs(totals: Totals) -> dict[str, Column]:
    return {name: total.of for name, total in totals.items()}


def _window_aggregates(totals: Totals, window: WindowSpec) -> dict[str, Column]:
    return {name: total.aggregate(name).over(window) for name, total in totals.items()}


def _aggregate_preceding_blocks(
    df: DataFrame, keys: Sequence[str], totals: Totals, start_offset: int
) -> DataFrame:
    """Return one row per key and block, aggregating the blocks from `start_offset` to -1."""
    block_totals = df.groupBy(*keys, "_block").agg(
        *(total.aggregate(name).alias(name) for name, total in totals.items())
    )
    preceding_window = (
        Window.partitionBy(*keys).orderBy("_block").rangeBetween(start_offset, -1)
    )
    return block_totals.withColumns(_window_aggregates(totals, preceding_window))
