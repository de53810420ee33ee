"""Categorical encoding using the median premium and median revenue of the training accounts.

Fitted encodings are a long-format table of `encoding`, `category` and `value`, with each category's account
count (`accounts`) and non-null measure count (`measures`). The cardinality of free-text categories grows with
the dataset, so the table stays distributed and is broadcast only after a size check.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from worthcast.functions.sql import join_expressions, named, text
from worthcast.operators.columns import derive_columns, melt
from worthcast.operators.quantiles import MEDIAN, medians, compute_weighted_quantiles
from worthcast.operators.skew import can_broadcast, lookup_join, total_bytes_expr


class Encoding(NamedTuple):
    """The median of `measure` grouped by `category`, stored under `name` and output as `column`."""

    name: str
    category: str
    measure: str
    column: str


# Saved models depend on these names. The two prefixed with "state" are actually grouped by region.
ENCODINGS = (
    Encoding("state_premium_sum", "region", "sum_premium", "state_premium_sum_encoded"),
    Encoding("state_revenue", "region", "annual_revenue", "state_revenue_encoded"),
    Encoding(
        "business_structure_premium_sum",
        "business_structure",
        "sum_premium",
        "business_structure_premium_sum_encoded",
    ),
    Encoding(
        "business_structure_revenue",
        "business_structure",
        "annual_revenue",
        "business_structure_revenue_encoded",
    ),
    Encoding(
        "industry_premium_sum",
        "industry",
        "sum_premium",
        "industry_sum_premium_encoded",
    ),
    Encoding(
        "industry_revenue", "industry", "annual_revenue", "industry_revenue_encoded"
    ),
    Encoding(
        "subindustry_premium_sum",
        "subindustry",
        "sum_premium",
        "subindustry_sum_premium_encoded",
    ),
    Encoding(
        "subindustry_revenue",
        "subindustry",
        "annual_revenue",
        "subindustry_revenue_encoded",
    ),
)
CATEGORIES = tuple(dict.fromkeys(encoding.category for encoding in ENCODINGS))
MEASURES = tuple(dict.fromkeys(encoding.measure for encoding in ENCODINGS))
ENCODED_COLUMNS = tuple(encoding.column for encoding in ENCODINGS)

FALLBACK_STRATEGIES = ("median", "mean", "zero")


def fit_encodings(accounts: DataFrame, accuracy: int | None = None) -> DataFrame:
    """Fit all encodings in a single aggregation over cleaned accounts, which must include `sum_premium`."""
    long_df = melt(accounts, CATEGORIES, MEASURES, "category").filter(
        "category IS NOT NULL"
    )
    count_exprs = {
        "accounts": "count(*)",
        **{f"_{measure}": f"count({measure})" for measure in MEASURES},
    }
    category_medians = medians(
        long_df, ["column_name", "category"], MEASURES, count_exprs, accuracy
    )

    structs = join_expressions(
        f"struct({text(category)} AS source, {text(name)} AS encoding, _{measure} AS measures, {measure} AS value)"
        for name, category, measure, _ in ENCODINGS
    )
    inline_expr = (
        f"inline(filter(array({structs}), entry -> entry.source = column_name))"
    )
    return category_medians.selectExpr("category", "accounts", inline_expr).select(
        "encoding", "category", "accounts", "measures", "value"
    )


def measure_encoding_sizes(encodings: DataFrame) -> tuple[dict[str, int], int]:
    """Return each encoding's size in bytes, used for broadcast decisions, and the maximum category count."""
    sizes = (
        encodings.groupBy("encoding")
        .agg(expr(total_bytes_expr(encodings)), F.count("*"))
        .collect()
    )
    return {name: size for name, size, _ in sizes}, max(
        (count for *_, count in sizes), default=0
    )


def apply_encodings(
    accounts: DataFrame, encodings: DataFrame, sizes: Mapping[str, int] | None = None
) -> DataFrame:
    """Add the encoded columns. Null and unseen categories are encoded as null."""
    sizes = measure_encoding_sizes(encodings)[0] if sizes is None else sizes
    names_by_measure = {
        measure: [
            encoding.name for encoding in ENCODINGS if encoding.measure == measure
        ]
        for measure in MEASURES
    }
    value_exprs = {
        f"_{measure}": f"max(value) FILTER (WHERE encoding IN ({join_expressions(map(text, names))}))"
        for measure, names in names_by_measure.items()
    }
    source_expr = f"map({join_expressions(f'{text(encoding.name)}, {text(encoding.category)}' for encoding in ENCODINGS)})[encoding]"
    lookup = encodings.groupBy(*named({"_source": source_expr}), "category").agg(
        *named(value_exprs)
    )
    # If all encodings fit in one broadcast, reuse it across the four lookup joins.
    share_broadcast = can_broadcast(lookup, sum(sizes.values()))
    for category in CATEGORIES:
        category_encodings = [
            encoding for encoding in ENCODINGS if encoding.category == category
        ]
        category_lookup = (
            lookup if share_broadcast else lookup.filter(f"_source = {text(category)}")
        )
        accounts = lookup_join(
            derive_columns(
                accounts, {"_entry": f"concat({text(category)}, ' ', {category})"}
            ),
            category_lookup.selectExpr(
                "concat(_source, ' ', category) AS _entry", *value_exprs
            ),
            ["_entry"],
            table_bytes=(
                sum(sizes.values())
                if share_broadcast
                else max(sizes.get(encoding.name, 0) for encoding in category_encodings)
            ),
        )
        columns = {
            encoding.column: f"_{encoding.measure}" for encoding in category_encodings
        }
        accounts = derive_columns(accounts, columns).drop("_entry", *value_exprs)
    return accounts


def compute_fallback_values(
    encodings: DataFrame,
    strategy: str,
    *,
    per_account: bool,
    most_categories: int | None = None,
) -> Mapping[str, float | None]:
    """Return the fallback value of each encoded column, used when the lookup yields null.

    Training sets `per_account` to weight categories by account count; scoring weights them equally.
    Both use only the fitted encodings, avoiding another scan of the accounts.
    """
    if strategy not in FALLBACK_STRATEGIES:
        raise ValueError(
            f"Unknown fallback strategy {strategy!r}; choose one of {', '.join(FALLBACK_STRATEGIES)}"
        )
    if strategy == "zero":
        return dict.fromkeys(ENCODED_COLUMNS, 0.0)

    non_null_encodings = encodings.filter("value IS NOT NULL")
    if strategy == "mean":
        mean_expr = (
            "sum(value * accounts) / sum(accounts)" if per_account else "avg(value)"
        )
        statistics = non_null_encodings.groupBy("encoding").agg(expr(mean_expr))
    elif per_account:
        statistics = compute_weighted_quantiles(
            non_null_encodings, ["encoding"], "value", "accounts", MEDIAN
        )
        statistics = statistics.selectExpr("encoding", "value[0]")
    else:
        statistics = medians(
            non_null_encodings, ["encoding"], ["value"], most_rows=most_categories
        )
    fallbacks = dict(statistics.collect())
    return {encoding.column: fallbacks.get(encoding.name) for encoding in ENCODINGS}
