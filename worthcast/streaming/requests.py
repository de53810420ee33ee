"""Streaming version of the prediction service.

Duplicate requests can arrive arbitrarily late, so there is no watermark and every request ID stays in
state. Deduplication runs after scoring so that only the smaller response rows are shuffled.
"""

from pyspark.sql import DataFrame, SparkSession

from worthcast.domain import REQUEST_COLUMNS
from worthcast.functions.sql import named, text
from worthcast.operators.requests import REJECTION_REASONS, score_requests
from worthcast.sources.model_store import load_model
from worthcast.sources.workspace import DataSource, Workspace
from worthcast.streaming.sinks import append_stream, upsert_stream
from worthcast.streaming.state import deduplicate_stream

# Truncate epoch seconds to get UTC hour boundaries regardless of the session time zone.
_HOUR_START = "timestamp_seconds(unix_seconds(received_at) - pmod(unix_seconds(received_at), 3600))"


def _build_response_stream(
    workspace: Workspace, files_per_batch: int | None
) -> DataFrame:
    model = load_model(workspace)
    requests = workspace.read_stream(
        "scoring_requests", REQUEST_COLUMNS, files_per_batch
    )
    return deduplicate_stream(score_requests(requests, model), ["request_id"])


def score_requests_stream(
    spark: SparkSession,
    data: DataSource,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Score requests as they arrive and append one response per request ID to the output table."""
    workspace = Workspace.of(spark, data)
    return append_stream(
        workspace,
        _build_response_stream(workspace, files_per_batch),
        "streamed_responses",
        interval,
    )


def request_traffic_stream(
    spark: SparkSession,
    data: DataSource,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain hourly request counts, error counts by reason and prediction statistics.

    Late-arriving requests update the row for their event-time hour.
    """
    workspace = Workspace.of(spark, data)
    agg_exprs = {
        "requests": "count(*)",
        "successes": "count_if(error IS NULL)",
        **{reason: f"count_if(error = {text(reason)})" for reason in REJECTION_REASONS},
        "min_prediction": "min(prediction)",
        "mean_prediction": "avg(prediction)",
        "max_prediction": "max(prediction)",
    }
    hourly_stats = (
        _build_response_stream(workspace, files_per_batch)
        .groupBy(*named({"hour_start": _HOUR_START}))
        .agg(*named(agg_exprs))
    )
    return upsert_stream(
        workspace, hourly_stats, "request_traffic", ["hour_start"], interval
    )
