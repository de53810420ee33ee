"""Descriptive statistics for tables and columns. String comparisons are always exact.

Callers that know an upper bound on the row count can pass `max_rows` to skip the jobs that measure table size.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, desc_nulls_last, lit

from worthcast.domain import TEST, TRAIN
from worthcast.functions.numbers import money_sum, has_distinct_values
from worthcast.functions.sql import join_expressions, named, quoted, text
from worthcast.operators.columns import melt, union_with_tag, union_all
from worthcast.operators.quantiles import (
    QUARTILES,
    compute_column_medians,
    medians,
    compute_quantiles,
)
from worthcast.operators.ranking import rank_large_table, rank_small_table, top
from worthcast.runtime import run_in_parallel


def count_keys(key_counts: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each table's row count and distinct key count from its per-key `count`. Null counts as one key."""
    agg_exprs = {
        "row_count": "coalesce(sum(count), 0)",
        "distinct_keys": "count(count)",
    }
    spark = next(iter(key_counts.values())).sparkSession
    table_names = spark.sql(
        f"SELECT explode(array({join_expressions(map(text, key_counts))})) AS table_name"
    )
    combined = union_with_tag(
        {name: df.select("count") for name, df in key_counts.items()}, "table_name"
    )
    return (
        union_all([combined, table_names]).groupBy("table_name").agg(*named(agg_exprs))
    )


def get_top_duplicate_keys(key_counts: DataFrame, key: str, k: int = 10) -> DataFrame:
    """Return the `k` most frequent non-null duplicate keys, given the `count` of each key."""
    duplicates = key_counts.filter(f"{quoted(key)} IS NOT NULL AND count > 1").select(
        key, "count"
    )
    return top(duplicates, [desc("count"), key], k)


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    agg_templates: Mapping[str, str],
    probabilities: Sequence | None = None,
    max_rows: int | None = None,
) -> DataFrame:
    """Return one row of `column_name` and statistics per column, even for an empty table.

    In each template, `{0}` is the column placeholder. If `probabilities` is set, exact `quantiles` are added.
    Columns are aggregated in wide format to avoid multiplying the input rows.
    """
    agg_exprs = {
        f"_{index}_{name}": template.format(quoted(column))
        for index, column in enumerate(columns)
        for name, template in agg_templates.items()
    }
    if probabilities:
        wide_df = compute_quantiles(
            df, [], columns, probabilities, agg_exprs, most_rows=max_rows
        )
    else:
        wide_df = df.agg(*named(agg_exprs))

    def build_struct(index: int, column: str) -> str:
        fields = [
            f"{text(column)} AS column_name",
            *(f"_{index}_{name} AS {name}" for name in agg_templates),
        ]
        return f"struct({join_expressions([*fields, f'{quoted(column)} AS quantiles'] if probabilities else fields)})"

    return wide_df.selectExpr(
        f"inline(array({join_expressions(build_struct(*column) for column in enumerate(columns))}))"
    )


def column_type_expr(df: DataFrame) -> str:
    """Return a SQL expression that maps `column_name` to that column's data type in `df`."""
    return f"map({join_expressions(text(part) for column in df.dtypes for part in column)})[column_name]"


def describe_numeric(
    df: DataFrame, columns: Sequence[str], max_rows: int | None = None
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each column."""
    agg_templates = {
        "n": "count({0})",
        "mean": "avg({0})",
        "std": "stddev_samp({0})",
        "min": "double(min({0}))",
        "max": "double(max({0}))",
    }
    quartile_exprs = "quantiles[0] AS p25", "quantiles[1] AS p50", "quantiles[2] AS p75"
    summary = aggregate_per_column(df, columns, agg_templates, QUARTILES, max_rows)
    return summary.selectExpr(
        "column_name", "n", "mean", "std", "min", *quartile_exprs, "max"
    )


def describe_strings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, distinct count and mode of each column, breaking ties by smallest value."""
    agg_exprs = {
        "n": "coalesce(sum(count), 0)",
        "distinct_count": "count(value)",
        "top_value": "min_by(value, struct(-count, value)) FILTER (WHERE value IS NOT NULL)",
        "top_count": "max(count)",
    }
    return (
        _add_placeholder_rows(value_counts(df, columns), columns)
        .groupBy("column_name")
        .agg(*named(agg_exprs))
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's data type, null statistics and exact distinct count, ranked by descending null count."""

    def build_stack_row(name: str, dtype: str) -> str:
        value_exprs = (
            f"NULL, {quoted(name)}"
            if dtype == "double"
            else f"string({quoted(name)}), NULL"
        )
        return f"{text(name)}, {value_exprs}"

    stack_expr = f"stack({len(df.columns)}, {join_expressions(build_stack_row(*column) for column in df.dtypes)})"
    counts = (
        df.selectExpr(f"{stack_expr} AS (column_name, text, number)")
        .groupBy("column_name", "text", "number")
        .count()
    )

    null_count_expr = (
        "coalesce(sum(count) FILTER (WHERE text IS NULL AND number IS NULL), 0)"
    )
    agg_exprs = {
        "data_type": column_type_expr(df),
        "null_count": null_count_expr,
        "null_percent": f"100 * {null_count_expr} / sum(count)",
        "distinct_count": "count(text) + count(number)",
    }
    profile = (
        _add_placeholder_rows(counts, df.columns)
        .groupBy("column_name")
        .agg(*named(agg_exprs))
    )
    return rank_small_table(profile, [desc("null_count"), "column_name"])


def get_distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct values of each column, including null."""
    return melt(df, columns).distinct()


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the `count` of each non-null `value` in each column."""
    return (
        melt(df, columns)
        .filter("value IS NOT NULL")
        .groupBy("column_name", "value")
        .count()
    )


def rank_by_median(
    df: DataFrame, segment: str, column: str, max_rows: int | None = None
) -> DataFrame:
    """Rank non-null segments by the exact `median` of `column`, highest first, with the `count` of values."""
    filtered = df.filter(f"{quoted(segment)} IS NOT NULL")
    segment_medians = medians(
        filtered,
        [segment],
        [column],
        {"count": f"count({quoted(column)})"},
        most_rows=max_rows,
    )
    order_by = [desc_nulls_last("median"), segment]
    return rank_large_table(
        segment_medians.withColumnRenamed(column, "median"),
        order_by,
        most_rows=max_rows,
    )


def rank_by_mean(
    partial_aggregates: DataFrame, segment: str, max_rows: int | None = None
) -> DataFrame:
    """Rank non-null segments by `mean` amount, highest first, combining their partial `sum` and `count` aggregates."""
    agg_exprs = {
        "count": "sum(count)",
        "mean": f"try_divide({money_sum('sum')}, sum(count))",
    }
    segment_means = (
        partial_aggregates.filter(f"{quoted(segment)} IS NOT NULL")
        .groupBy(segment)
        .agg(*named(agg_exprs))
    )
    return rank_large_table(
        segment_means, [desc_nulls_last("mean"), segment], most_rows=max_rows
    )


def preview_rows(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first `n` rows sorted by `order_by`, with the table's row count in `total_rows`."""
    return top(df, order_by, n).withColumn("total_rows", lit(df.count()).cast("bigint"))


def compute_feature_shift(
    train: DataFrame, test: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compare each feature's null rate, mean and median between the training and test sets.

    `mean_shift` is the change in the mean, measured in training standard deviations.
    """
    agg_exprs = {
        "null_share": "avg(int(value IS NULL))",
        "mean": "avg(value)",
        "std": f"CASE WHEN {has_distinct_values('value')} THEN stddev_samp(value) END",
    }

    def compute_split_stats(df: DataFrame, split: str) -> DataFrame:
        long_df = df.selectExpr(
            f"posexplode(array({join_expressions(map(quoted, features))})) AS (slot, value)"
        )
        return long_df.groupBy("slot").agg(
            *named({f"{split}_{name}": expr for name, expr in agg_exprs.items()})
        )

    spark = train.sparkSession
    train_medians, test_medians = run_in_parallel(
        spark,
        lambda: compute_column_medians(train, features),
        lambda: compute_column_medians(test, features),
    )
    feature_medians = spark.createDataFrame(
        [
            (index, name, train_medians[name], test_medians[name])
            for index, name in enumerate(features)
        ],
        "slot int, feature string, train_median double, test_median double",
    )
    joined = feature_medians.join(
        compute_split_stats(train, TRAIN), "slot", "left"
    ).join(compute_split_stats(test, TEST), "slot", "left")
    columns = (
        f"{split}_{name}"
        for name in ("null_share", "mean", "median")
        for split in (TRAIN, TEST)
    )
    return joined.selectExpr(
        "feature",
        *columns,
        "try_divide(test_mean - train_mean, train_std) AS mean_shift",
    )


def _add_placeholder_rows(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a placeholder row per column so that columns without values still appear after grouping."""
    placeholders = counts.sparkSession.sql(
        f"SELECT explode(array({join_expressions(map(text, columns))})) AS column_name"
    )
    return union_all([counts, placeholders])
