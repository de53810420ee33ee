"""Approximate statistics from mergeable sketches, for when an exact result is not worth the shuffle cost."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from worthcast.functions.sql import double, join_expressions, named, quoted
from worthcast.operators.columns import derive_columns, nullify_non_finite
from worthcast.operators.profiling import aggregate_per_column
from worthcast.operators.quantiles import compute_quantiles

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# 2^15 HyperLogLog registers give a standard error of 0.6%.
_REGISTER_BITS = 15


def estimate_distinct(df: DataFrame) -> DataFrame:
    """Compute exact row and null counts and a `distinct_estimate` for every column in a single scan."""
    # Hash the values first, because the sketch supports neither doubles nor empty strings.
    hash_exprs = {
        name: f"CASE WHEN {quoted(name)} IS NOT NULL THEN xxhash64({quoted(name)}) END"
        for name in df.columns
    }
    statistics = {
        "row_count": "count(*)",
        "null_count": "count(*) - count({0})",
        "distinct_estimate": f"hll_sketch_estimate(hll_sketch_agg({{0}}, {_REGISTER_BITS}))",
    }
    return aggregate_per_column(
        derive_columns(nullify_non_finite(df), hash_exprs), df.columns, statistics
    )


def estimate_quantile_edges(df: DataFrame, column: str, num_bins: int) -> DataFrame:
    """Estimate the quantile bin `edge` at each `step`, with exact total (`count`) and cumulative (`at_or_below`) counts."""
    probabilities = [Fraction(step, num_bins) for step in range(1, num_bins)]
    (edges,) = compute_quantiles(
        df, [], [column], probabilities, accuracy=QUANTILE_ACCURACY
    ).first()
    edges = [*map(double, edges or ())]
    aggregates = {
        "count": f"count({quoted(column)})",
        "edges": f"cast(array({join_expressions(edges)}) AS array<double>)",
        "below": f"cast(array({join_expressions(f'count_if({quoted(column)} <= {edge})' for edge in edges)}) AS array<bigint>)",
    }
    edges_df = df.agg(*named(aggregates)).selectExpr(
        "count", "below", "posexplode(edges) AS (place, edge)"
    )
    return edges_df.selectExpr(
        "place + 1 AS step", "count", "edge", "below[place] AS at_or_below"
    )


def find_heavy_hitters(
    df: DataFrame, key: str, inverse_support: int = 1_000
) -> DataFrame:
    """Return keys found in at least `1 / inverse_support` of the rows with a non-null key, with `count` and `total`.

    A frequent-items sketch yields at most `2 * inverse_support` candidates with no false negatives. A second
    scan counts only those candidates, so the counts are exact and no other key is shuffled.
    """
    keys_df = df.select(key).filter(f"{quoted(key)} IS NOT NULL")
    candidates_df = (
        keys_df.freqItems([key], 1 / (2 * inverse_support))
        .toDF("items")
        .selectExpr("explode(items) AS candidate")
    )
    counts_df = (
        keys_df.join(broadcast(candidates_df), col(key) == col("candidate"), "left")
        .groupBy("candidate")
        .count()
    )
    frequencies_df = counts_df.selectExpr(
        f"candidate AS {quoted(key)}", "count", "sum(count) OVER () AS total"
    )
    return frequencies_df.filter(
        f"{quoted(key)} IS NOT NULL AND count * {inverse_support} >= total"
    )
