"""Running totals of the training quotes, per account and per industry."""

from pyspark.sql import DataFrame, SparkSession

from worthcast.domain import KEY, LABEL, LABELLED_QUOTE_COLUMNS, TRAIN, UNKNOWN_INDUSTRY
from worthcast.functions.numbers import money_sum
from worthcast.functions.sql import named
from worthcast.operators.cleaning import impute_constant
from worthcast.operators.columns import derive_columns, union_all
from worthcast.operators.rollups import (
    ACCOUNT_VALUE,
    QUOTE_AGGREGATES,
    aggregate_by_account,
    keyed_quotes,
)
from worthcast.plans import book
from worthcast.sources.keyed_table import KeyedTable
from worthcast.sources.workspace import DataSource, Workspace
from worthcast.streaming.sinks import upsert_stream

_ACCOUNT_TOTALS = {
    **{name: QUOTE_AGGREGATES[name] for name in ("num_quotes", "total_quotes")},
    "num_products_requested": "bigint(size(collect_set(product)))",
    "num_carriers": "bigint(size(collect_set(carrier_id)))",
    **{
        name: QUOTE_AGGREGATES[name]
        for name in ("sum_premium", "avg_premium", "min_premium", "max_premium")
    },
    LABEL: ACCOUNT_VALUE,
}

_SEGMENT_COUNTS = {
    "quotes": "count(*)",
    "premiums": "count(premium)",
    "outcomes": "count(convert)",
    "purchases": "sum(convert)",
}
_SEGMENT_AMOUNTS = {
    "quoted_premium": money_sum("premium"),
    "converted_premium": ACCOUNT_VALUE,
}
_SEGMENT_MEANS = {
    "mean_premium": "try_divide(quoted_premium, premiums)",
    "conversion_rate": "try_divide(purchases, outcomes)",
}


def quote_totals_stream(
    spark: SparkSession,
    data: DataSource,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update each account's quote counts, premium totals and realised value as quotes arrive.

    State is one row per account, regardless of quote volume, holding its totals and distinct products and
    carriers. Spark partially aggregates before the shuffle, and each micro-batch upserts only the changed rows.
    """
    workspace = Workspace.of(spark, data)
    quotes = keyed_quotes(
        workspace.read_stream("quotes_train", LABELLED_QUOTE_COLUMNS, files_per_batch)
    )
    totals = quotes.groupBy(KEY).agg(*named(_ACCOUNT_TOTALS))
    return upsert_stream(workspace, totals, "quote_totals", [KEY], interval)


def segment_premium_stream(
    spark: SparkSession,
    data: DataSource,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update each industry's mean premium and conversion rate as quotes arrive.

    Each micro-batch is pre-aggregated by account to avoid skew in the join with the accounts table.
    The output table stores running sums and counts so the means can be updated incrementally.
    """
    workspace = Workspace.of(spark, data)
    industries = book.load_raw_accounts(workspace, TRAIN).select(KEY, "industry")
    industries = impute_constant(industries, {"industry": UNKNOWN_INDUSTRY})
    sum_exprs = {name: f"sum({name})" for name in _SEGMENT_COUNTS} | {
        name: money_sum(name) for name in _SEGMENT_AMOUNTS
    }

    def compute_industry_updates(
        batch_df: DataFrame, batch_id: int | None, table: KeyedTable
    ) -> DataFrame:
        partial_totals = [
            aggregate_by_account(batch_df, _SEGMENT_COUNTS | _SEGMENT_AMOUNTS).join(
                industries, KEY
            )
        ]
        if table.version() is not None:
            partial_totals.append(table.read())
        totals = (
            union_all(partial_totals)
            .groupBy("industry")
            .agg(*named({**sum_exprs, "_accounts": f"count({KEY})"}))
        )
        return derive_columns(
            totals.filter("_accounts > 0").drop("_accounts"), _SEGMENT_MEANS
        )

    quotes = workspace.read_stream(
        "quotes_train", LABELLED_QUOTE_COLUMNS, files_per_batch
    )
    segment_premiums = upsert_stream(
        workspace,
        quotes,
        "segment_premiums",
        ["industry"],
        interval,
        compute_industry_updates,
    )
    return segment_premiums.select(
        "industry", "quotes", *_SEGMENT_MEANS, "converted_premium"
    )
