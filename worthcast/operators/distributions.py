"""Histograms and kernel density estimates for distribution plots.

The operators take the long format produced by `melt`, with non-null doubles in `value`, and process each
`column_name` independently. Column statistics have one row per column, so they are safe to broadcast.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from worthcast.functions.sql import named
from worthcast.operators.columns import derive_columns, melt
from worthcast.runtime import materialize

# Beyond this many bandwidths the Gaussian kernel is below 1e-31 of its peak, negligible at double precision.
_KERNEL_CUTOFF = 12
# Replacing the values in a bin this narrow with their mean changes a curve by far less than 1% of its peak.
_CELLS_PER_BANDWIDTH = 32


def log1p_positive_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ln(1 + x) of the positive values in long format, making skewed amounts easier to plot."""
    return derive_columns(
        melt(df, columns).filter("value > 0"), {"value": "log1p(value)"}
    )


def compute_histograms(long_df: DataFrame, num_bins: int) -> DataFrame:
    """Count the values in equal-width bins from each column's minimum to its maximum, including empty bins.

    Upper edges are exclusive, except for the last bin. A constant column gets a range of width 1.
    """
    padding = "if(min(value) = max(value), 0.5D, 0D)"
    ranges = _compute_column_stats(
        long_df, {"low": f"min(value) - {padding}", "high": f"max(value) + {padding}"}
    )

    # Floating-point division can be off by one bin at an edge, so check the estimate against the reported edges.
    estimated_bin = (
        f"least(int((value - low) / (high - low) * {num_bins}), {num_bins - 1})"
    )
    too_high = f"int(value < {_grid_point_expr('guess', num_bins)})"
    too_low = f"int(guess < {num_bins - 1} AND value >= {_grid_point_expr('guess + 1', num_bins)})"
    binned = derive_columns(
        long_df.join(broadcast(ranges), "column_name"), {"guess": estimated_bin}
    )
    counts = binned.groupBy(
        "column_name", *named({"bin": f"guess - {too_high} + {too_low}"})
    ).count()

    all_bins = derive_columns(ranges, {"bin": f"explode(sequence(0, {num_bins - 1}))"})
    columns = {
        "lower_edge": _grid_point_expr("bin", num_bins),
        "upper_edge": _grid_point_expr("bin + 1", num_bins),
        "count": "coalesce(count, 0)",
    }
    return all_bins.join(counts, ["column_name", "bin"], "left").select(
        "column_name", "bin", *named(columns)
    )


def compute_density_curves(
    long_df: DataFrame, num_points: int, *, exact: bool = True
) -> DataFrame:
    """Estimate the Gaussian kernel `density` on an evenly spaced grid over each column's range, using Scott's rule.

    Equal values are aggregated first, and each contributes only to grid points within the kernel cutoff.
    If `exact` is false, nearby values are also binned, so the kernel is evaluated a few thousand times per
    column regardless of table size. Columns with fewer than two distinct values are omitted.
    """
    agg_exprs = {
        "low": "min(value)",
        "high": "max(value)",
        "total": "count(*)",
        "bandwidth": "stddev_samp(value) * pow(count(*), -0.2D)",
    }
    column_stats = _compute_column_stats(long_df, agg_exprs).filter(
        "low < high AND bandwidth > 0"
    )
    if exact:
        weighted_values = long_df.groupBy("column_name", "value").count()
    else:
        bin_index = expr(f"floor((value - low) / bandwidth * {_CELLS_PER_BANDWIDTH})")
        binned = long_df.join(broadcast(column_stats), "column_name").groupBy(
            "column_name", bin_index
        )
        weighted_values = binned.agg(
            *named({"value": "avg(value)", "count": "count(*)"})
        )

    num_steps = num_points - 1
    center = f"(value - low) / (high - low) * {num_steps}"
    radius = f"{_KERNEL_CUTOFF} * bandwidth / (high - low) * {num_steps}"
    nearby_points = f"sequence(int(greatest(floor({center} - {radius}), 0)), int(least(ceil({center} + {radius}), {num_steps})))"
    kernel = f"exp(-pow(({_grid_point_expr('point', num_steps)} - value) / bandwidth, 2) / 2)"
    exploded = derive_columns(
        weighted_values.join(broadcast(column_stats), "column_name"),
        {"point": f"explode({nearby_points})"},
    )
    kernel_sums = exploded.groupBy("column_name", "point").agg(
        *named({"mass": f"sum(count * {kernel})"})
    )

    grid = derive_columns(column_stats, {"point": f"explode(sequence(0, {num_steps}))"})
    columns = {
        "value": _grid_point_expr("point", num_steps),
        "density": "coalesce(mass, 0) / (total * bandwidth * sqrt(2 * pi()))",
    }
    return grid.join(kernel_sums, ["column_name", "point"], "left").select(
        "column_name", "point", *named(columns)
    )


def _compute_column_stats(
    long_df: DataFrame, agg_exprs: Mapping[str, str]
) -> DataFrame:
    return materialize(long_df.groupBy("column_name").agg(*named(agg_exprs)))


def _grid_point_expr(step: str, num_steps: int) -> str:
    """Return SQL for the grid point at `step` of `num_steps` equal steps from `low`, ending exactly at `high`."""
    return (
        f"if({step} = {num_steps}, high, low + ({step}) * ((high - low) / {num_steps}))"
    )
