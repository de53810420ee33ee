"""Aggregation of quotes to one row per account.

Quotes with a null account key are dropped. Quotes are not deduplicated.
"""

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame

from worthcast.domain import KEY, LABEL
from worthcast.functions.numbers import mean_of_rates, money_sum, has_distinct_values
from worthcast.functions.ordered import array_quantile, longest_run_length
from worthcast.functions.sql import join_expressions, named, text
from worthcast.operators.columns import (
    derive_columns,
    melt,
    nullify_non_finite,
    union_all,
)
from worthcast.operators.joins import join_rollups
from worthcast.operators.quantiles import compute_weighted_quantiles
from worthcast.operators.skew import lookup_join, split_hot_groups
from worthcast.runtime import materialize

CONVERTED_PREMIUM = "(CASE WHEN convert = 1 THEN premium END)"

# Aggregates with fixed-size state. Spark partially aggregates before the shuffle, so they scale to any account size.
QUOTE_AGGREGATES = {
    "num_quotes": "count(product)",
    "total_quotes": "count(carrier_id)",
    "sum_premium": money_sum("premium"),
    "avg_premium": f"try_divide({money_sum('premium')}, count(premium))",
    "min_premium": "min(premium)",
    "max_premium": "max(premium)",
    "premium_range": "max(premium) - min(premium)",
}
ACCOUNT_VALUE = money_sum(CONVERTED_PREMIUM)

ROLLUP_COLUMNS = (
    "num_quotes",
    "num_products_requested",
    "sum_premium",
    "avg_premium",
    "min_premium",
    "max_premium",
    "premium_range",
    "iqr_premium",
    "carrier_diversity",
    "premium_ratio_max_avg",
    LABEL,
    "num_carriers",
    "total_quotes",
    "carrier_concentration",
    "product_concentration",
)

CONVERSION_FEATURES = {
    "product": "avg_product_conversion_rate",
    "carrier_id": "avg_carrier_conversion_rate",
}

_RATIOS = {
    "carrier_diversity": "num_carriers / _quotes",
    "premium_ratio_max_avg": "try_divide(max_premium, avg_premium + 1e-6)",
    "carrier_concentration": "nullif(_top_carrier_id, 0) / _quotes",
    "product_concentration": "nullif(_top_product, 0) / _quotes",
}
_COUNTS = {"product": "num_quotes", "carrier_id": "total_quotes"}
_DISTINCT_COUNTS = {"product": "num_products_requested", "carrier_id": "num_carriers"}


def keyed_quotes(quotes: DataFrame) -> DataFrame:
    """Drop quotes with a null account key and replace non-finite premiums with null."""
    return nullify_non_finite(quotes.filter(f"{KEY} IS NOT NULL"))


def aggregate_by_account(quotes: DataFrame, aggregates: Mapping[str, str]) -> DataFrame:
    """Compute the named aggregates over each account's quotes."""
    return keyed_quotes(quotes).groupBy(KEY).agg(*named(aggregates))


def roll_up_quotes(
    quotes: DataFrame, aggregates: Mapping[str, str] | None = None
) -> DataFrame:
    """Compute each account's 14 statistics, its label if `convert` is present, and any additional aggregates.

    Distinct counts, concentrations and quartiles need all of an account's quotes. Ordinary accounts
    use small sorted arrays built in a single shuffle; hot accounts use value counts.
    """
    has_label = "convert" in quotes.columns
    totals = {
        **QUOTE_AGGREGATES,
        "_quotes": "count(*)",
        **({LABEL: ACCOUNT_VALUE} if has_label else {}),
        **(aggregates or {}),
    }

    ordinary_df, hot_df, _ = split_hot_groups(keyed_quotes(quotes), [KEY])
    rollup_dfs = []
    if ordinary_df is not None:
        rollup_dfs.append(_roll_up_from_lists(ordinary_df, totals))
    if hot_df is not None:
        rollup_dfs.append(_roll_up_from_counts(hot_df, aggregates))

    columns = [name for name in ROLLUP_COLUMNS if has_label or name != LABEL]
    return derive_columns(union_all(rollup_dfs), _RATIOS).selectExpr(
        KEY, *columns, *(aggregates or ())
    )


def _roll_up_from_lists(quotes: DataFrame, totals: Mapping[str, str]) -> DataFrame:
    array_aggs = {
        name: f"sort_array(collect_list({name}))"
        for name in ("premium", *_DISTINCT_COUNTS)
    }
    statistics = {
        "iqr_premium": f"{array_quantile('premium', 3, 4)} - {array_quantile('premium', 1, 4)}"
    }
    for name, distinct_count_col in _DISTINCT_COUNTS.items():
        statistics[distinct_count_col] = f"bigint(size(array_distinct({name})))"
        statistics[f"_top_{name}"] = longest_run_length(name)
    # Repartition first: partial aggregation does not shrink the arrays, and the narrow quote rows are cheaper to shuffle.
    accounts_df = (
        quotes.repartition(KEY).groupBy(KEY).agg(*named({**totals, **array_aggs}))
    )
    return derive_columns(accounts_df, statistics).drop(*array_aggs)


def _roll_up_from_counts(
    quotes: DataFrame, aggregates: Mapping[str, str] | None
) -> DataFrame:
    """Derive all statistics from product, carrier and premium value counts, computed in a single scan.

    For premium counts, `value` marks whether the quote converted. Only additional `aggregates` need another scan.
    """
    categorical_entries = [f"{text(name)}, {name}, NULL" for name in _DISTINCT_COUNTS]
    converted_flag = (
        "CASE WHEN convert = 1 THEN 'bought' END"
        if "convert" in quotes.columns
        else "NULL"
    )
    unpivot_expr = f"stack({len(categorical_entries) + 1}, {join_expressions(categorical_entries)}, 'premium', {converted_flag}, premium) AS (field, value, premium)"
    counts_df = materialize(
        quotes.selectExpr(KEY, unpivot_expr)
        .groupBy(KEY, "field", "value", "premium")
        .count()
    )

    premium_sum = money_sum("premium", "count")
    statistics = {
        name: QUOTE_AGGREGATES[name]
        for name in ("min_premium", "max_premium", "premium_range")
    } | {
        "_quotes": "sum(count) FILTER (WHERE field = 'premium')",
        "sum_premium": premium_sum,
        "avg_premium": f"try_divide({premium_sum}, sum(count) FILTER (WHERE premium IS NOT NULL))",
        LABEL: money_sum("(CASE WHEN value = 'bought' THEN premium END)", "count"),
    }
    for name, distinct_count_col in _DISTINCT_COUNTS.items():
        field_filter = f"field = {text(name)} AND value IS NOT NULL"
        statistics[_COUNTS[name]] = (
            f"coalesce(sum(count) FILTER (WHERE {field_filter}), 0)"
        )
        statistics[distinct_count_col] = f"count_if({field_filter})"
        statistics[f"_top_{name}"] = f"max(count) FILTER (WHERE {field_filter})"
    quartiles_df = compute_weighted_quantiles(
        counts_df, [KEY], "premium", "count", (Fraction(1, 4), Fraction(3, 4))
    )
    return join_rollups(
        counts_df.groupBy(KEY).agg(*named(statistics)),
        quartiles_df.selectExpr(KEY, "premium[1] - premium[0] AS iqr_premium"),
        *([quotes.groupBy(KEY).agg(*named(aggregates))] if aggregates else []),
    )


def compute_premium_dispersion(quotes: DataFrame) -> DataFrame:
    """Compute the sample standard deviation and skewness of premiums per account, plus conversions if available."""
    count = "double(count(premium))"
    aggregates = {
        "premiums": "count(premium)",
        "std_premium": "stddev_samp(premium)",
        "premium_skewness": f"""CASE
            WHEN {count} < 3 THEN NULL
            WHEN {has_distinct_values("premium")} THEN skewness(premium) * sqrt({count} * ({count} - 1)) / ({count} - 2)
            ELSE 0 END""",
    }
    if "convert" in quotes.columns:
        aggregates["converted_quotes"] = "count_if(convert = 1)"
    return aggregate_by_account(quotes, aggregates)


def fit_conversion_rates(quotes: DataFrame) -> DataFrame:
    """Compute the conversion rate of each product and each carrier, as `column_name`, `value` and `rate`."""
    outcomes_df = melt(quotes, list(CONVERSION_FEATURES), ["convert"]).filter(
        "value IS NOT NULL"
    )
    return materialize(
        outcomes_df.groupBy("column_name", "value").agg(
            *named({"rate": "avg(convert)"})
        )
    )


def compute_mean_conversion_rates(quotes: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Average the fitted conversion rates over each account's quotes. Quotes without a rate are ignored."""
    quotes = keyed_quotes(quotes.select(KEY, *CONVERSION_FEATURES))
    for name, feature in CONVERSION_FEATURES.items():
        lookup_df = rates_df.filter(f"column_name = {text(name)}").select(
            *named({name: "value", feature: "rate"})
        )
        quotes = lookup_join(quotes, lookup_df, [name])
    return quotes.groupBy(KEY).agg(
        *named({name: mean_of_rates(name) for name in CONVERSION_FEATURES.values()})
    )
