"""Regression metrics and error analysis for account value predictions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from worthcast.domain import KEY, LABEL, SEGMENTS
from worthcast.functions.numbers import has_distinct_values
from worthcast.functions.sql import named
from worthcast.models.prediction import compute_staged_errors
from worthcast.models.trees import Ensemble
from worthcast.operators.columns import derive_columns, melt, get_existing_columns
from worthcast.operators.ranking import rank_large_table, top

_MEAN_SQUARED_ERROR = f"avg(pow(prediction - {LABEL}, 2))"

METRICS = {
    "accounts": "count(*)",
    "rmse": f"sqrt({_MEAN_SQUARED_ERROR})",
    "mae": f"avg(abs(prediction - {LABEL}))",
    "r2": f"CASE WHEN {has_distinct_values(LABEL)} THEN 1 - try_divide({_MEAN_SQUARED_ERROR}, var_pop({LABEL})) END",
}
HIGH_ERROR_SHARE = {"high_error_share": "avg(int(high_error))"}


def compute_regression_metrics(
    predictions: DataFrame,
    group_columns: Sequence[str] = (),
    aggregates: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute count, RMSE, MAE and R2 of `prediction` against the label, plus any extra `aggregates`, per group."""
    return predictions.groupBy(*group_columns).agg(
        *named({**METRICS, **(aggregates or {})})
    )


def add_residuals(predictions: DataFrame, threshold_percent: float = 25) -> DataFrame:
    """Add `abs_error`, `error_percent` and `high_error`. If the label is zero, any nonzero error counts as high."""
    abs_error = f"abs(prediction - {LABEL})"
    error_percent = f"try_divide(100 * {abs_error}, {LABEL})"
    is_high_error = f"coalesce({error_percent} > {threshold_percent}, {abs_error} > 0)"
    return derive_columns(
        predictions,
        {
            "abs_error": abs_error,
            "error_percent": error_percent,
            "high_error": is_high_error,
        },
    )


def get_largest_errors(residuals: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` accounts with the largest absolute error."""
    columns = KEY, LABEL, "prediction", "abs_error", "error_percent"
    return top(residuals.select(*columns), [desc("abs_error"), KEY], k)


def compute_high_error_rates(
    residuals: DataFrame, segment_columns: Sequence[str] = SEGMENTS
) -> DataFrame:
    """Rank the values of each available segment column by their percentage of high errors, highest first."""
    if columns := get_existing_columns(residuals, segment_columns):
        long_df = melt(residuals, columns, ["high_error"], "segment")
    else:
        long_df = residuals.selectExpr(
            "high_error", "'' AS column_name", "string(NULL) AS segment"
        )
    agg_exprs = {
        "accounts": "count(*)",
        "high_errors": "count_if(high_error)",
        "high_error_percent": "100 * count_if(high_error) / count(*)",
    }
    error_rates = (
        long_df.filter("segment IS NOT NULL")
        .groupBy("column_name", "segment")
        .agg(*named(agg_exprs))
    )
    return rank_large_table(
        error_rates, [desc("high_error_percent"), "segment"], ["column_name"]
    )


def compute_error_curve(labelled_df: DataFrame, model: Ensemble) -> DataFrame:
    """Compute RMSE and MAE at each stage of the ensemble, with the number of trees used in `trees`."""
    stages = labelled_df.sparkSession.range(len(model.trees)).selectExpr(
        "int(id + 1) AS trees"
    )
    errors = compute_staged_errors(labelled_df, LABEL, [model], ["true"])
    return stages.join(errors, "trees", "left").selectExpr(
        "trees", "sqrt(mse) AS rmse", "mae"
    )
