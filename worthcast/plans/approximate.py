"""Approximate versions of the exact reports, with lower cost and known error bounds."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from worthcast.domain import INPUT_TABLES, KEY, LABEL, TRAIN
from worthcast.operators import sketches
from worthcast.operators.columns import union_with_tag
from worthcast.operators.encoding import fit_encodings
from worthcast.operators.quantiles import compute_quantiles
from worthcast.operators.rollups import keyed_quotes
from worthcast.operators.sketches import QUANTILE_ACCURACY
from worthcast.plans import book, exploration
from worthcast.sources.workspace import DataSource, Workspace


def approx_preprocess_accounts(
    spark: SparkSession, data: DataSource, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Clean both datasets, imputing missing numeric values with approximate medians."""
    workspace = Workspace.of(spark, data)
    return book.union_datasets(
        workspace,
        lambda dataset: book.cleaned_accounts(workspace, dataset, accuracy=accuracy),
    )


def approx_median_encodings(
    spark: SparkSession, data: DataSource, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Fit the category encodings from approximate medians, in a single pass regardless of category size."""
    encodings = fit_encodings(
        book.build_encoding_inputs(Workspace.of(spark, data)), accuracy
    )
    return encodings.select("encoding", "category", "measures", "value")


def approx_distinct_profile(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return row, null and approximate distinct counts for every column of the four input tables."""
    workspace = Workspace.of(spark, data)
    return union_with_tag(
        {
            name: sketches.estimate_distinct(workspace.read(name))
            for name in INPUT_TABLES
        },
        "table_name",
    )


def approx_premium_quartiles(
    spark: SparkSession, data: DataSource, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Estimate premium quartiles per training account, using bounded memory even for the largest accounts."""
    quotes = keyed_quotes(book.load_raw_quotes(Workspace.of(spark, data), TRAIN))
    probabilities = Fraction(1, 4), Fraction(3, 4)
    return compute_quantiles(
        quotes,
        [KEY],
        ["premium"],
        probabilities,
        {"premiums": "count(premium)"},
        accuracy,
    ).selectExpr(
        KEY,
        "premiums",
        "premium[0] AS p25",
        "premium[1] AS p75",
        "premium[1] - premium[0] AS iqr_premium",
    )


def approx_label_deciles(spark: SparkSession, data: DataSource) -> DataFrame:
    """Estimate the decile edges of account value, with an exact count of accounts at or below each edge."""
    edges = sketches.estimate_quantile_edges(
        book.build_account_labels(Workspace.of(spark, data)), LABEL, 10
    )
    return edges.withColumnsRenamed({"step": "decile", "count": "accounts"})


def approx_heavy_accounts(
    spark: SparkSession, data: DataSource, one_in: int = 1_000
) -> DataFrame:
    """Find the account keys with at least `1 / one_in` of the training quotes, without counting every key."""
    heavy_hitters = sketches.find_heavy_hitters(
        book.load_raw_quotes(Workspace.of(spark, data), TRAIN), KEY, one_in
    )
    return heavy_hitters.withColumnsRenamed(
        {"count": "quotes_estimate", "total": "keyed_quotes"}
    )


def approx_density_curves(
    spark: SparkSession, data: DataSource, points: int = 200
) -> DataFrame:
    """Estimate density curves from binned values, to within 1% of the exact curves."""
    return exploration.compute_log_densities(
        exploration.materialize_skewed_columns(Workspace.of(spark, data)),
        points,
        exact=False,
    )
