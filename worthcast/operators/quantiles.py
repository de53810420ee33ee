"""Exact, linearly interpolated quantiles for groups of any size.

Spark's `percentile` keeps all distinct values of a group in one task. Here only groups below the
size limit are sorted in a single task. Hot groups use iterative histogram refinement: values are
bucketed, and buckets containing a target rank are subdivided until each holds one distinct value.
Counts are partially aggregated before the shuffle, and the full table is scanned twice.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from worthcast.functions.numbers import round_to_significant_bits
from worthcast.functions.ordered import array_quantile, quantile, quantile_ranks
from worthcast.functions.sql import double, join_expressions, named, quoted
from worthcast.operators.columns import derive_columns, union_all
from worthcast.operators.skew import (
    lookup_join,
    get_max_group_rows,
    split_hot_groups,
    total_bytes_expr,
)
from worthcast.runtime import materialize

MEDIAN = (Fraction(1, 2),)
QUARTILES = (Fraction(1, 4), Fraction(1, 2), Fraction(3, 4))

_BUCKETS_PER_RANGE = 4_096


def compute_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    columns: Sequence[str],
    probabilities: Sequence[Fraction],
    aggregates: Mapping[str, str] | None = None,
    accuracy: int | None = None,
    most_rows: int | None = None,
) -> DataFrame:
    """Return one row per group, with an array of quantiles for each of `columns`.

    Values must be finite or null. Null values are ignored, and null keys form their own group.
    `aggregates` are additional named SQL aggregates over the same groups. If `accuracy` is set,
    quantiles are approximated in a single scan with a relative rank error of up to `1 / accuracy`.
    `most_rows` is an optional upper bound on the group size.
    """
    aggregates = aggregates or {}
    if accuracy is not None:
        percentages = f"array({join_expressions(map(double, probabilities))})"
        approx_aggs = {
            name: f"percentile_approx(double({quoted(name)}), {percentages}, {accuracy})"
            for name in columns
        }
        return df.groupBy(*group_cols).agg(*named({**aggregates, **approx_aggs}))

    ordinary_df, hot_df, num_hot_groups = split_hot_groups(df, group_cols, most_rows)
    result_dfs = []
    if ordinary_df is not None:
        result_dfs.append(
            _quantiles_by_sorting(
                ordinary_df, group_cols, columns, probabilities, aggregates
            )
        )
    if hot_df is not None:
        result_dfs.append(
            _quantiles_by_counting(
                hot_df, group_cols, columns, probabilities, aggregates, num_hot_groups
            )
        )
    return union_all(result_dfs)


def medians(
    df: DataFrame,
    group_cols: Sequence[str],
    columns: Sequence[str],
    aggregates: Mapping[str, str] | None = None,
    accuracy: int | None = None,
    most_rows: int | None = None,
) -> DataFrame:
    """Return the median of each of `columns` per group. See `compute_quantiles` for the parameters."""
    quantiles_df = compute_quantiles(
        df, group_cols, columns, MEDIAN, aggregates, accuracy, most_rows
    )
    return derive_columns(
        quantiles_df, {name: f"{quoted(name)}[0]" for name in columns}
    )


def compute_column_medians(
    df: DataFrame,
    columns: Sequence[str],
    accuracy: int | None = None,
    most_rows: int | None = None,
) -> dict[str, float | None]:
    """Return the median of each column over the whole table."""
    return (
        medians(df, [], columns, accuracy=accuracy, most_rows=most_rows)
        .first()
        .asDict()
        if columns
        else {}
    )


def compute_weighted_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    column: str,
    weight_col: str,
    probabilities: Sequence[Fraction],
) -> DataFrame:
    """Compute per-group quantiles of one column using frequency weights. All-null groups are omitted."""
    values_df = df.filter(f"{quoted(column)} IS NOT NULL").selectExpr(
        *map(quoted, group_cols),
        f"double({quoted(column)}) AS _value",
        f"{quoted(weight_col)} AS _weight",
    )
    ordinary_df, hot_df, num_hot_groups = split_hot_groups(values_df, group_cols)
    range_dfs = []
    if ordinary_df is not None:
        range_dfs.append(
            _find_target_ranges(
                _assign_initial_buckets(ordinary_df, "_value"),
                group_cols,
                probabilities,
            )
        )
    if hot_df is not None:
        range_dfs.append(
            _refine_ranges(hot_df, group_cols, probabilities, num_hot_groups)
        )
    return _interpolate_quantiles(
        union_all(range_dfs), group_cols, probabilities
    ).withColumnRenamed("_quantiles", column)


def _quantiles_by_counting(
    df: DataFrame,
    group_cols: Sequence[str],
    columns: Sequence[str],
    probabilities: Sequence[Fraction],
    aggregates: Mapping[str, str],
    num_groups: int,
) -> DataFrame:
    keys = [*group_cols, "_column"]
    values_expr = (
        f"array({join_expressions(f'double({quoted(name)})' for name in columns)})"
    )
    values_df = df.selectExpr(
        *map(quoted, group_cols),
        f"posexplode({values_expr}) AS (_column, _value)",
        "1 AS _weight",
    )
    ranges_df = _refine_ranges(
        values_df.filter("_value IS NOT NULL"),
        keys,
        probabilities,
        num_groups * len(columns),
    )
    quantiles_df = _interpolate_quantiles(ranges_df, keys, probabilities)

    # The union with the totals also preserves groups whose values are all null.
    totals_df = df.groupBy(*group_cols).agg(*named({**aggregates, "_rows": "count(*)"}))
    merge_aggs = {name: f"max({quoted(name)})" for name in aggregates}
    merge_aggs |= {
        name: f"max(_quantiles) FILTER (WHERE _column = {index})"
        for index, name in enumerate(columns)
    }
    return (
        union_all([totals_df, quantiles_df])
        .groupBy(*group_cols)
        .agg(*named(merge_aggs))
    )


def _quantiles_by_sorting(
    df: DataFrame,
    group_cols: Sequence[str],
    columns: Sequence[str],
    probabilities: Sequence[Fraction],
    aggregates: Mapping[str, str],
) -> DataFrame:
    numerators, denominator = _to_common_denominator(probabilities)
    array_aggs = {
        name: f"sort_array(collect_list(double({quoted(name)})))" for name in columns
    }
    quantile_exprs = {
        name: f"transform({numerators}, step -> {array_quantile(quoted(name), 'step', denominator)})"
        for name in columns
    }
    # With many groups Spark uses sort-based aggregation, which is faster when the leading key is numeric.
    hash_cols = (
        named({"_hash": f"xxhash64({join_expressions(map(quoted, group_cols))})"})
        if len(group_cols) > 1
        else []
    )
    return derive_columns(
        df.groupBy(*hash_cols, *group_cols).agg(*named({**aggregates, **array_aggs})),
        quantile_exprs,
    ).drop("_hash")


def _to_common_denominator(fractions: Sequence[Fraction]) -> tuple[str, int]:
    """Return the fractions as a SQL array of numerators and their common denominator."""
    denominator = math.lcm(*(fraction.denominator for fraction in fractions))
    return (
        f"array({join_expressions(int(fraction * denominator) for fraction in fractions)})",
        denominator,
    )


def _assign_initial_buckets(values_df: DataFrame, bucket_expr: str) -> DataFrame:
    """Initialize each group as one range of unknown size starting at rank 0, bucketed by `bucket_expr`."""
    return derive_columns(
        values_df,
        {
            "_start": "0L",
            "_total": "bigint(NULL)",
            "_cell": _bucket_key_expr(bucket_expr),
        },
    )


def _bucket_key_expr(bucket_expr: str) -> str:
    """Key buckets by xxhash64, which is one-to-one on 64 bits, since low-precision doubles collide in hash tables."""
    return f"xxhash64({bucket_expr})"


def _find_target_ranges(
    values_df: DataFrame, keys: Sequence[str], probabilities: Sequence[Fraction]
) -> DataFrame:
    """Count the values in each bucket and keep the buckets that contain a target rank.

    `_start` is the first rank of the bucket's parent range. The bucket itself covers the ranks
    from `_first` (inclusive) to `_end` (exclusive), and the values from `_low` to `_high`.
    """
    bucket_aggs = {
        "_size": "sum(_weight)",
        "_rows": "count(*)",
        "_low": "min(_value)",
        "_high": "max(_value)",
    }
    buckets_df = values_df.groupBy(*keys, "_start", "_cell").agg(
        *named({**bucket_aggs, "_total": "max(_total)"})
    )

    partition_clause = (
        f"PARTITION BY {join_expressions([*map(quoted, keys), '_start'])}"
    )
    end_rank = f"_start + sum(_size) OVER ({partition_clause} ORDER BY _low)"
    total_weight = f"coalesce(_total, sum(_size) OVER ({partition_clause}))"
    ranges_df = derive_columns(
        buckets_df,
        {"_first": f"{end_rank} - _size", "_end": end_rank, "_total": total_weight},
    )

    numerators, denominator = _to_common_denominator(probabilities)
    lower_rank, upper_rank = quantile_ranks("_total", "step", denominator)
    return ranges_df.filter(
        f"exists({numerators}, step -> {upper_rank} >= _first AND {lower_rank} < _end)"
    )


def _refine_ranges(
    values_df: DataFrame,
    keys: Sequence[str],
    probabilities: Sequence[Fraction],
    num_groups: int,
) -> DataFrame:
    """Return single-valued ranges that together cover all target ranks.

    The initial buckets are logarithmic and get coarser as `num_groups` grows, so each task has far fewer
    buckets than rows. After that, a range within the size limit is bucketed by exact value, which
    resolves it. A larger range is split into equal-width buckets, which resolves 12 of a double's 53 bits,
    so the loop terminates within a few iterations for any distribution.
    """
    max_group_rows = get_max_group_rows(values_df.sparkSession)
    equal_width_bucket = (
        f"floor((_value - _low) / (_high - _low) * {_BUCKETS_PER_RANGE})"
    )
    refined_bucket = _bucket_key_expr(
        f"if(_rows <= {max_group_rows}, _value, {equal_width_bucket})"
    )
    join_keys = [*keys, "_start", "_cell"]

    values_df = _assign_initial_buckets(
        values_df,
        round_to_significant_bits(
            "_value", min(max(12 - num_groups.bit_length(), 3), 8)
        ),
    )
    resolved_dfs = []
    while True:
        ranges_df = materialize(_find_target_ranges(values_df, keys, probabilities))
        resolved_dfs.append(ranges_df.filter("_low = _high"))
        unresolved_df = ranges_df.filter("_low < _high")
        max_range_rows, size_bytes = unresolved_df.selectExpr(
            "max(_rows)", total_bytes_expr(unresolved_df)
        ).first()
        if max_range_rows is None:
            return union_all(resolved_dfs)

        matched_df = lookup_join(
            values_df.drop("_total"),
            unresolved_df,
            join_keys,
            "inner",
            match_nulls=True,
            table_bytes=size_bytes,
        )
        values_df = matched_df.select(
            *keys,
            "_value",
            "_weight",
            "_total",
            *named({"_start": "_first", "_cell": refined_bucket}),
        )
        if max_range_rows <= max_group_rows:
            return union_all(
                [*resolved_dfs, _find_target_ranges(values_df, keys, probabilities)]
            )
        values_df = materialize(values_df)


def _interpolate_quantiles(
    ranges_df: DataFrame, keys: Sequence[str], probabilities: Sequence[Fraction]
) -> DataFrame:
    """Interpolate each group's `_quantiles` from its single-valued ranges (at most two per probability)."""
    numerators, denominator = _to_common_denominator(probabilities)
    range_aggs = {
        "_spans": "collect_list(struct(_first, _end, _low))",
        "_total": "max(_total)",
    }
    quantile_expr = quantile(
        lambda rank: f"filter(_spans, span -> span._first <= {rank} AND {rank} < span._end)[0]._low",
        "_total",
        "step",
        denominator,
    )
    output_exprs = {"_quantiles": f"transform({numerators}, step -> {quantile_expr})"}
    return (
        ranges_df.groupBy(*keys)
        .agg(*named(range_aggs))
        .select(*keys, *named(output_exprs))
    )
