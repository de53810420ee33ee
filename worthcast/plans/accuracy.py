"""Reports on the deployed model's accuracy on labelled accounts and its predictions for the test batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from worthcast.domain import KEY, LABEL, SEGMENTS, TEST, TRAIN
from worthcast.functions.numbers import round_money
from worthcast.functions.sql import quoted
from worthcast.models.prediction import predict
from worthcast.models.trees import Ensemble
from worthcast.operators import evaluation, profiling, scoring
from worthcast.operators.columns import derive_columns
from worthcast.operators.features import Batch
from worthcast.operators.requests import score_requests, request_body_expr
from worthcast.operators.sampling import quantile_bins
from worthcast.plans import book
from worthcast.runtime import materialize
from worthcast.sources.workspace import DataSource, Workspace


def compute_residuals(
    model: Ensemble, batch: Batch, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the model's residuals for the labelled accounts in a batch."""
    labelled_df = batch.labelled_inputs(passthrough_cols)
    return evaluation.add_residuals(
        labelled_df.select(
            KEY, *passthrough_cols, LABEL, predict(model).alias("prediction")
        )
    )


def prediction_residuals(spark: SparkSession, data: DataSource) -> DataFrame:
    """Score the labelled accounts with the deployed model and report each account's absolute and relative error."""
    return compute_residuals(
        *book.load_model_and_batch(Workspace.of(spark, data), TRAIN)
    )


def stored_model_metrics(spark: SparkSession, data: DataSource) -> DataFrame:
    """Report the deployed model's overall regression metrics and its share of errors above 25 percent."""
    return evaluation.compute_regression_metrics(
        prediction_residuals(spark, data), aggregates=evaluation.HIGH_ERROR_SHARE
    )


def worst_predictions(spark: SparkSession, data: DataSource, k: int = 10) -> DataFrame:
    """Rank the accounts with the largest prediction errors under the deployed model."""
    return evaluation.get_largest_errors(prediction_residuals(spark, data), k)


def high_error_by_segment(spark: SparkSession, data: DataSource) -> DataFrame:
    """Rank industries, regions and business structures by their percentage of high-error predictions."""
    model, batch = book.load_model_and_batch(Workspace.of(spark, data), TRAIN)
    return evaluation.compute_high_error_rates(
        compute_residuals(model, batch, SEGMENTS)
    )


def error_by_value_decile(spark: SparkSession, data: DataSource) -> DataFrame:
    """Report error metrics per account value decile, to compare accuracy on small and large accounts."""
    residuals_df = derive_columns(
        prediction_residuals(spark, data), {"_cents": round_money(LABEL)}
    ).drop(KEY)
    binned_df = quantile_bins(materialize(residuals_df), "_cents")
    mean_aggs = {"mean_value": f"avg({LABEL})", "mean_prediction": "avg(prediction)"}
    metrics_df = evaluation.compute_regression_metrics(
        binned_df, ["bin"], mean_aggs | evaluation.HIGH_ERROR_SHARE
    )
    return metrics_df.select(
        "bin", "accounts", *mean_aggs, "rmse", "mae", "high_error_share"
    )


def boosting_error_curve(spark: SparkSession, data: DataSource) -> DataFrame:
    """Report the deployed model's error after each boosting round, to help choose the number of trees."""
    model, batch = book.load_model_and_batch(Workspace.of(spark, data), TRAIN)
    return evaluation.compute_error_curve(batch.labelled_inputs(), model)


def preview_predictions(spark: SparkSession, data: DataSource, n: int = 5) -> DataFrame:
    """Show the first test batch predictions by key, with the total row count, as a smoke test."""
    model, batch = book.load_model_and_batch(Workspace.of(spark, data), TEST)
    preview_batch = batch._replace(
        features=profiling.preview_rows(batch.features, [KEY], n)
    )
    return scoring.score_batch(preview_batch, model, ["rank", "total_rows"]).select(
        "rank", KEY, LABEL, "total_rows"
    )


def predicted_value_by_segment(spark: SparkSession, data: DataSource) -> DataFrame:
    """Summarize the predicted value of the test batch per industry, region and business structure."""
    model, batch = book.load_model_and_batch(Workspace.of(spark, data), TEST)
    return scoring.summarize_segments(
        materialize(scoring.score_batch(batch, model, SEGMENTS).drop(KEY)), SEGMENTS
    )


def batch_request_parity(spark: SparkSession, data: DataSource) -> DataFrame:
    """Score each test account's unimputed features through the request path, alongside its batch prediction.

    The predictions match whenever the request succeeds. Requests with missing features fail, as only batches impute.
    """
    model, batch = book.load_model_and_batch(Workspace.of(spark, data), TEST)
    request_exprs = {
        "body": request_body_expr(model.features),
        "missing_count": " + ".join(
            f"int({quoted(name)} IS NULL)" for name in model.features
        ),
    }
    inputs_df = batch.with_columns(request_exprs).inputs(list(request_exprs))
    responses_df = score_requests(
        inputs_df.select(KEY, *request_exprs, predict(model).alias("batch_prediction")),
        model,
    )
    return responses_df.selectExpr(
        KEY,
        "missing_count",
        "status",
        "prediction AS request_prediction",
        "batch_prediction",
    )
