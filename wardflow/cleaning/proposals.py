"""Derive valid ranges from the data using iterative sigma clipping.

Clipping only ever narrows an interval and can take dozens of iterations. To avoid one Spark job
per iteration, each pass aggregates an item's remaining values into a fixed number of bins, and a
single task then runs every iteration that can be computed exactly from those bins. When a cutoff
falls inside a bin, the next pass rebins the remaining values at a finer resolution.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import to_arrow_schema

from wardflow.functions.numbers import is_finite
from wardflow.operators.joins import dimension_join
from wardflow.operators.unions import concatenate
from wardflow.schemas import DOUBLE, FLAG, INT, LONG, build_schema
from wardflow.sources.workspace import materialize

# Margin added to the cutoff so that floating-point error never removes a value.
TOLERANCE = 1e-9

_ITEM_COLUMNS = ("itemid", "value_count", "rounds", "width")
_TRIM_STATE_SCHEMA = build_schema(
    itemid=LONG,
    value_count=LONG,
    kept_count=LONG,
    rounds=INT,
    valid_low=DOUBLE,
    valid_high=DOUBLE,
    impute=DOUBLE,
    settled=FLAG,
)


def derive_ranges(
    events: DataFrame,
    num_stddevs: float = 4.0,
    min_count: int = 30,
    cells: int = 16_384,
) -> DataFrame:
    """Return the sigma-clipped bounds and mean per item with at least `min_count` finite values.

    Each iteration removes all values more than `num_stddevs` population standard deviations from
    the mean of the remaining values. `rounds` counts the iterations that removed values. `cells`
    is the number of bins; it limits the rows per item in a task and does not affect the result.
    """
    if num_stddevs < 1 or cells < 2:
        raise ValueError("trimming needs at least one standard deviation and two cells")
    counts = events.groupBy("itemid", "value").agg(expr("count(*) AS n"))
    histogram = materialize(counts).where(is_finite(col("value")))
    initial_bounds = histogram.groupBy("itemid").agg(
        expr("sum(n) AS value_count"),
        expr("0 AS rounds"),
        expr("min(value) AS valid_low"),
        expr("max(value) AS valid_high"),
    )
    pending_items = materialize(initial_bounds.where(col("value_count") >= min_count))
    converged_dfs = []
    while True:
        bins_by_item = _aggregate_bins(histogram, pending_items, cells).groupBy(
            *_ITEM_COLUMNS
        )
        trim_state = materialize(
            bins_by_item.applyInArrow(
                _make_trim_function(num_stddevs), _TRIM_STATE_SCHEMA
            )
        )
        converged_dfs.append(trim_state.where("settled").drop("settled"))
        pending_items = trim_state.where("NOT settled")
        if pending_items.isEmpty():
            return concatenate(*converged_dfs)


def _aggregate_bins(histogram: DataFrame, items: DataFrame, cells: int) -> DataFrame:
    """Aggregate remaining values into equal-width bins: count, min, max, mean and sum of squares.

    Offsets are measured from each bin's lower edge to preserve precision far from zero, and scaled
    by bin width so their squares cannot overflow. Halving before subtracting also avoids overflow.
    """
    bin_index = "coalesce(floor(try_divide(value / 2 - valid_low / 2, width / 2)), 0)"
    bin_edge = f"least((valid_low / 2 + {bin_index} * (width / 2)) * 2, valid_high)"
    return (
        dimension_join(histogram, items, ["itemid"])
        .where("value BETWEEN valid_low AND valid_high")
        .withColumn("width", expr(f"valid_high / {cells} - valid_low / {cells}"))
        .withColumn("edge", expr(bin_edge))
        .withColumn("offset", expr("coalesce(try_divide(value - edge, width), 0)"))
        .groupBy(*_ITEM_COLUMNS, "edge")
        .agg(
            expr("sum(n) AS count"),
            expr("min(value) AS low"),
            expr("max(value) AS high"),
            expr("edge + sum(n * offset) / sum(n) * width AS mean"),
            expr(
                "sum(n * offset * offset) - pow(sum(n * offset), 2) / sum(n) AS squares"
            ),
        )
    )


def _make_trim_function(num_stddevs: float) -> Callable[[tuple, pa.Table], pa.Table]:
    """Build the clipping UDF as a closure so that executors do not need this package installed."""
    schema = to_arrow_schema(_TRIM_STATE_SCHEMA)

    def trim(key: tuple, cells: pa.Table) -> pa.Table:
        itemid, value_count, rounds, width = (scalar.as_py() for scalar in key)
        bins = np.column_stack(
            cells.select(["count", "low", "high", "mean", "squares"]).columns
        )
        converged = False
        while not converged:
            count, low, high, means, sum_squares = bins.T
            lower_bound = float(low.min())
            upper_bound = float(high.max())
            # Scaling by a power of two is exact and prevents overflow in sums and squares.
            scale = 2.0 ** (math.frexp(max(-lower_bound, upper_bound))[1] - 1)
            means = means.clip(low, high) / scale
            scaled_mean = float(np.average(means, weights=count))
            if upper_bound - lower_bound < width and (low < high).any():
                break  # The bins are too coarse to measure the variance of the remaining values.
            bin_norms = np.sqrt(sum_squares[low < high].clip(0)) * (width / scale)
            total_sum_squares = (
                bin_norms @ bin_norms + count @ (means - scaled_mean) ** 2
            )
            max_deviation = (
                num_stddevs * math.sqrt(total_sum_squares / count.sum())
                + TOLERANCE / scale
            )
            lower_bound = max(lower_bound, (scaled_mean - max_deviation) * scale)
            upper_bound = min(upper_bound, (scaled_mean + max_deviation) * scale)
            in_bounds = (low >= lower_bound) & (high <= upper_bound)
            converged = bool(in_bounds.all())
            rounds += not converged
            if (~in_bounds & (high >= lower_bound) & (low <= upper_bound)).any():
                break  # A cutoff falls inside a bin, so the next pass must rebin.
            bins = bins[in_bounds]
        mean = scaled_mean * scale
        row = (
            itemid,
            value_count,
            int(count.sum()),
            rounds,
            lower_bound,
            upper_bound,
            mean,
            converged,
        )
        return pa.table([[value] for value in row], schema=schema)

    return trim
