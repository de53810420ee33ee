"""Tests that streaming results match batch results regardless of arrival order or restarts."""

import time
from collections import Counter, defaultdict
from functools import partial
from pathlib import Path
from statistics import fmean

import pytest
from pyspark.sql.streaming import DataStreamWriter

from tests import by_hand
from tests.books import write_input_tables, write_table_like
from tests.support import assert_same_rows, read_rows, to_records, run_sql
from worthcast.plans import book_sql
from worthcast.runtime import run_in_parallel
from worthcast.sources.workspace import Workspace
from worthcast.streaming import accounts, quotes, quotes_sql, requests


def run_stream_with_replay(spark, stream, input_dir: str, table: str, tmp_dir: Path):
    """Stream a table as three interleaved files, deleting a checkpoint commit midway to force a batch replay."""
    rows = read_rows(input_dir, table)
    source_dir = tmp_dir / "inbox"
    workspace = Workspace(spark, input_dir, tmp_dir / "out", {table: source_dir})
    for part in (2, 0):
        write_table_like(
            source_dir / f"{part}.parquet", input_dir, table, rows[part::3]
        )
    stream(spark, workspace, files_per_batch=1)

    # Delete the last batch's commit to simulate a crash right after its output was written.
    commits = list(tmp_dir.glob("out/*_progress/commits/*1*"))
    assert commits
    for commit in commits:
        commit.unlink()
    write_table_like(source_dir / "1.parquet", input_dir, table, rows[1::3])
    return stream(spark, workspace, files_per_batch=1)


@pytest.fixture(scope="module")
def requests_dir(tmp_path_factory, sample_dir) -> str:
    """Input directory with duplicate scoring requests, one of which is redelivered many times."""
    rows = read_rows(sample_dir, "scoring_requests")
    rows += rows[:20] + rows[:1] * 40
    return write_input_tables(
        tmp_path_factory.mktemp("requests"), sample_dir, scoring_requests=rows
    )


@pytest.fixture(scope="module")
def responses(requests_dir) -> list[dict]:
    feature_names = [
        row["feature"] for row in read_rows(requests_dir, "model_features")
    ]
    trees = by_hand.build_trees(read_rows(requests_dir, "model_trees"))
    requests_by_id = {
        row["request_id"]: row for row in read_rows(requests_dir, "scoring_requests")
    }
    return [
        by_hand.expected_response(row.pop("body"), feature_names, trees) | row
        for row in requests_by_id.values()
    ]


def test_each_request_gets_exactly_one_response(
    spark, requests_dir, responses, tmp_path
):
    actual = run_stream_with_replay(
        spark,
        requests.score_requests_stream,
        requests_dir,
        "scoring_requests",
        tmp_path,
    )
    assert_same_rows(actual, responses)


def test_late_requests_update_hourly_aggregates(
    spark, requests_dir, responses, tmp_path
):
    responses_by_hour = defaultdict(list)
    for response in responses:
        responses_by_hour[
            response["received_at"].replace(minute=0, second=0, microsecond=0)
        ].append(response)
    expected = []
    for start, rows in responses_by_hour.items():
        errors = Counter(row["error"] for row in rows)
        values = [row["prediction"] for row in rows if not row["error"]]
        counts = {
            name: errors[name]
            for name in ("malformed", "not_a_number", "missing_features")
        }
        stats = {"min_prediction": min, "mean_prediction": fmean, "max_prediction": max}
        stats = {
            name: agg_func(values) if values else None
            for name, agg_func in stats.items()
        }
        expected.append(
            {
                "hour_start": start,
                "requests": len(rows),
                "successes": len(values),
                **counts,
                **stats,
            }
        )

    actual = run_stream_with_replay(
        spark,
        requests.request_traffic_stream,
        requests_dir,
        "scoring_requests",
        tmp_path,
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    ("stream", "sql"),
    [
        (quotes.quote_totals_stream, quotes_sql.QUOTE_TOTALS),
        (quotes.segment_premium_stream, quotes_sql.SEGMENT_PREMIUMS),
    ],
    ids=["accounts", "industries"],
)
def test_quote_totals_count_each_quote_exactly_once(
    spark, awkward_dir, tmp_path, stream, sql
):
    assert_same_rows(
        run_stream_with_replay(spark, stream, awkward_dir, "quotes_train", tmp_path),
        run_sql(awkward_dir, sql),
    )


def get_stream_plan(spark, monkeypatch, stream, input_dir: str) -> str:
    """Run a stream and return the physical plan of its last micro-batch."""
    queries, start = [], DataStreamWriter.start
    monkeypatch.setattr(
        DataStreamWriter,
        "start",
        lambda writer: queries.append(start(writer)) or queries[-1],
    )
    stream(spark, input_dir)
    return queries[-1]._jsq.explainInternal(False)


def test_quote_totals_scan_batch_once_without_python_udfs(
    spark, awkward_dir, monkeypatch
):
    plan = get_stream_plan(spark, monkeypatch, quotes.quote_totals_stream, awkward_dir)
    assert (
        plan.count("FileScan") == 1 and "partial_count" in plan and "Arrow" not in plan
    )


def test_quote_totals_keep_one_state_row_per_account_and_write_one_table(
    spark, awkward_dir, tmp_path, monkeypatch
):
    queries, start = [], DataStreamWriter.start
    monkeypatch.setattr(
        DataStreamWriter,
        "start",
        lambda writer: queries.append(start(writer)) or queries[-1],
    )
    totals = quotes.quote_totals_stream(spark, Workspace(spark, awkward_dir, tmp_path))

    state_operators = (
        operator
        for progress in queries[-1].recentProgress
        for operator in progress.stateOperators
    )
    assert (
        sum(operator.numRowsUpdated for operator in state_operators) == totals.count()
    )
    assert {entry.name for entry in tmp_path.iterdir()} == {
        "quote_totals",
        "quote_totals_progress",
    }


def test_request_body_is_not_shuffled(spark, requests_dir, monkeypatch):
    plan = get_stream_plan(
        spark, monkeypatch, requests.score_requests_stream, requests_dir
    )
    post_scoring_plan = plan.partition("ArrowEvalPython")[0]
    assert (
        post_scoring_plan.count("Exchange") == plan.count("Exchange") == 1
        and "body" not in post_scoring_plan
    )


@pytest.mark.parametrize(
    "stream",
    [
        requests.score_requests_stream,
        requests.request_traffic_stream,
        quotes.quote_totals_stream,
        quotes.segment_premium_stream,
    ],
)
def test_stream_without_input_returns_empty_table(spark, sample_dir, tmp_path, stream):
    (tmp_path / "inbox").mkdir()
    locations = dict.fromkeys(("scoring_requests", "quotes_train"), tmp_path / "inbox")
    assert (
        stream(spark, Workspace(spark, sample_dir, tmp_path / "out", locations)).count()
        == 0
    )


def test_stream_with_trigger_interval_waits_for_new_files(spark, awkward_dir, tmp_path):
    (tmp_path / "inbox").mkdir()
    workspace = Workspace(
        spark, awkward_dir, tmp_path / "out", {"quotes_train": tmp_path / "inbox"}
    )

    def add_file_and_stop_query():
        deadline = time.monotonic() + 60
        while not spark.streams.active and time.monotonic() < deadline:
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            (tmp_path / "inbox" / "late.parquet").hardlink_to(
                f"{awkward_dir}/quotes_train.parquet"
            )
            while (
                not any(progress.numInputRows for progress in query.recentProgress)
                and time.monotonic() < deadline
            ):
                query.processAllAvailable()
        finally:
            query.stop()

    stream = partial(
        quotes.segment_premium_stream, spark, workspace, interval="200 milliseconds"
    )
    actual, _ = run_in_parallel(spark, stream, add_file_and_stop_query)
    assert_same_rows(actual, run_sql(awkward_dir, quotes_sql.SEGMENT_PREMIUMS))


def train_imputed_inputs_sql() -> str:
    """Build the SQL for the test accounts' model inputs, imputing from the training accounts only."""
    train_median = "median({0}) FILTER (WHERE dataset = 'train') OVER"
    peer_window = "PARTITION BY state, business_structure, industry"
    numeric_fill = (
        f"coalesce({{0}}, {train_median} ({peer_window}), {train_median} ()) AS {{0}}"
    )
    categorical_fill = """coalesce({0}, (SELECT {0} FROM coded WHERE dataset = 'train' AND {0} IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS {0}"""
    encoded_columns = ", ".join(
        f"""coalesce((SELECT value FROM encodings WHERE encoding = '{name}' AND category = {source}),
            (SELECT median(value) FROM encodings WHERE encoding = '{name}')) AS {column}"""
        for column, (source, name) in book_sql.ENCODING_SPECS.items()
    )
    return f"""
    WITH coded AS (SELECT * REPLACE ({book_sql.STATE_CODE} AS state) FROM ({book_sql.RAW_ACCOUNTS})),
    categorized AS (
        SELECT * REPLACE (
            {book_sql.format_each(categorical_fill, ("state", "business_structure"))},
            {book_sql.format_each("coalesce({0}, 'Unknown') AS {0}", ("industry", "subindustry"))})
        FROM (FROM coded LEFT JOIN state_regions USING (state))),
    quoted AS (
        FROM (SELECT * REPLACE ({book_sql.format_each(numeric_fill, book_sql.NUMERIC_COLUMNS)}) FROM categorized)
        LEFT JOIN ({book_sql.QUOTE_ROLLUP}) USING (dataset, account_uuid)),
    encodings AS ({book_sql.encodings_sql("quoted")})
    SELECT *, {book_sql.DERIVED_COLUMNS}, {encoded_columns} FROM quoted
    """


def test_streamed_accounts_are_imputed_from_training_data_only(
    spark, awkward_dir, tmp_path
):
    names = [row["feature"] for row in read_rows(awkward_dir, "model_features")]
    imputed = book_sql.format_each(
        "coalesce({0}, median({0}) FILTER (WHERE dataset = 'train') OVER ()) AS {0}",
        names,
    )
    inputs = run_sql(
        awkward_dir,
        f"SELECT account_uuid, {imputed} FROM ({train_imputed_inputs_sql()}) QUALIFY dataset = 'test'",
    )
    trees = by_hand.build_trees(read_rows(awkward_dir, "model_trees"))
    expected = [
        {
            "account_uuid": row["account_uuid"],
            "account_value": round(by_hand.prediction(trees, row) * 100) / 100,
        }
        for row in to_records(inputs)
    ]
    actual = run_stream_with_replay(
        spark, accounts.score_accounts_stream, awkward_dir, "accounts_test", tmp_path
    )
    assert_same_rows(actual, expected)
