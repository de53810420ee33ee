"""Tests that upload parsing matches Python's csv module and that merges are independent of file order."""

import math
import re
from datetime import UTC, datetime
from pathlib import Path

import pytest

from tests import by_hand
from tests.books import write_input_tables, write_table_like
from tests.support import (
    assert_same_rows,
    index_by_key,
    get_physical_plan,
    read_rows,
    to_records,
    run_sql,
)
from worthcast.domain import ACCOUNT_COLUMNS, INPUT_TABLES, LABELLED_QUOTE_COLUMNS
from worthcast.jobs import uploads
from worthcast.plans import book_sql, quality
from worthcast.sources.workspace import Workspace

HEADER = ",".join(ACCOUNT_COLUMNS)
QUOTE_HEADER = ",".join(LABELLED_QUOTE_COLUMNS)

# Synthetic files with deliberately messy content: (kind, export day, content).
EDGE_CASE_FILES = [
    ("accounts", 1, ""),
    ("accounts", 1, "\ufeff\r\n\n"),
    ("accounts", 1, HEADER),
    ("accounts", 1, HEADER.upper() + "\nlost,CA"),
    (
        "accounts",
        9,
        f'\ufeff\n{HEADER}\r\nnew,"N""Y","a,b","x\r\n\r\ny",1e3, 2 ,3d,"NA",\r\n\r\nnew,TX\r\n',
    ),
    ("accounts", 9, f'{HEADER}\n,OH\n""\n \n'),
    (
        "accounts",
        2,
        f"{HEADER}\nnew,late and older\ntoo,long,,,,,,,,\nwide,CA,,\"{'y""' * 20_000}\",Infinity,1e999",
    ),
    ("accounts", 3, f"state,{HEADER},extra\nfirst,twice,second"),
    (
        "quotes",
        4,
        f"{QUOTE_HEADER}\nnew,a,1,007,1.0\nnew,a,1,007,1.0\nnew,b,$2,7,2\n,c,3,8,-0",
    ),
    (
        "quotes",
        4,
        f"{QUOTE_HEADER}\nnew,a,1,007,1.0\nnew,a,1,007,1.0\nnew,b,$2,7,2\n,c,3,8,-0",
    ),
    (
        "quotes",
        5,
        f"{QUOTE_HEADER}\nnew,a,1,007,1.0\nnew,a,1,007,1.0\nnew,b,$2,7,2\n,c,3,8,-0",
    ),
    ("claims", 5, "a,,b\n1,,+2 \n2,NA,2.0"),
]


@pytest.fixture(scope="module")
def files(sample_dir) -> list[dict]:
    edge_cases = [
        {
            "file_id": 1_000 + index,
            "kind": kind,
            "exported_at": datetime(2025, 9, day, tzinfo=UTC),
            "content": content,
        }
        for index, (kind, day, content) in enumerate(EDGE_CASE_FILES)
    ]
    return read_rows(sample_dir, "upload_files") + edge_cases


@pytest.fixture(scope="module")
def folder(tmp_path_factory, sample_dir, files) -> str:
    tables = {table: read_rows(sample_dir, table) for table in INPUT_TABLES}
    return write_input_tables(
        tmp_path_factory.mktemp("uploads"), sample_dir, upload_files=files, **tables
    )


@pytest.fixture(scope="module")
def current_accounts(folder, files) -> list[dict]:
    def finite_or_none(value):
        return None if isinstance(value, float) and not math.isfinite(value) else value

    export_times = {file["file_id"]: file["exported_at"] for file in files}
    records = by_hand.parse_csv_records(files, "accounts", ACCOUNT_COLUMNS)
    records = sorted(
        records,
        key=lambda row: (
            export_times[row["file_id"]],
            row["file_id"],
            row["record_no"],
        ),
    )
    latest = {
        row["account_uuid"]: row
        for row in read_rows(folder, "accounts_test") + records
        if row["account_uuid"]
    }
    return [
        {
            **{name: finite_or_none(row[name]) for name in ACCOUNT_COLUMNS},
            "source_file_id": row.get("file_id"),
        }
        for row in latest.values()
    ]


@pytest.fixture(scope="module")
def uploaded_quotes(files) -> list[dict]:
    unique_files = {
        (file["exported_at"], file["content"]): file
        for file in files
        if file["kind"] == "quotes"
    }
    return list(
        by_hand.parse_csv_records(
            list(unique_files.values()), "quotes", LABELLED_QUOTE_COLUMNS
        )
    )


@pytest.fixture(scope="module")
def merged_folder(tmp_path_factory, folder, current_accounts, uploaded_quotes) -> str:
    """Input directory whose tables already include the uploaded accounts and quotes."""
    tables = {table: read_rows(folder, table) for table in INPUT_TABLES}
    tables |= {
        "accounts_test": current_accounts,
        "quotes_test": tables["quotes_test"] + uploaded_quotes,
    }
    return write_input_tables(tmp_path_factory.mktemp("merged"), folder, **tables)


@pytest.fixture(scope="module")
def current_rollup(merged_folder, uploaded_quotes) -> list[dict]:
    sql = f"SELECT * EXCLUDE (dataset, account_value) FROM ({book_sql.QUOTE_ROLLUP}) WHERE dataset = 'test'"
    keys = [quote["account_uuid"] for quote in uploaded_quotes]
    return [
        {**row, "uploaded_quotes": keys.count(row["account_uuid"])}
        for row in to_records(run_sql(merged_folder, sql))
    ]


def test_account_ingestion_casts_types_and_quarantines_rejects(
    spark, folder, files, tmp_path
):
    records = uploads.ingest_account_files(spark, Workspace(spark, folder, tmp_path))

    assert_same_rows(
        records, by_hand.parse_csv_records(files, "accounts", ACCOUNT_COLUMNS)
    )
    rejects = spark.read.parquet(f"{tmp_path}/rejected_accounts").filter(
        "file_id >= 1000"
    )
    assert sorted(rejects.select("file_id", "record_no", "reason").collect()) == [
        (1000, 0, "missing_columns"),
        (1001, 0, "missing_columns"),
        (1003, 0, "missing_columns"),
        (1006, 2, "too_many_fields"),
    ]


def test_quote_ingestion_casts_types(spark, folder, files):
    records = uploads.ingest_quote_files(spark, folder)
    assert_same_rows(
        records, by_hand.parse_csv_records(files, "quotes", LABELLED_QUOTE_COLUMNS)
    )


def test_validates_required_columns_and_field_counts(spark, folder, files):
    required = {
        "accounts": list(ACCOUNT_COLUMNS),
        "quotes": list(LABELLED_QUOTE_COLUMNS)[:4],
    }
    expected = []
    for file in (file for file in files if file["kind"] in required):
        header, records = by_hand.parse_csv(file["content"])
        missing = [name for name in required[file["kind"]] if name not in header]
        expected.append(
            {
                "file_id": file["file_id"],
                "kind": file["kind"],
                "missing_columns": missing,
                "accepted": not missing,
                "records": len(records),
                "short_records": sum(len(record) < len(header) for record in records),
                "long_records": sum(len(record) > len(header) for record in records),
            }
        )
    assert_same_rows(quality.validate_input_files(spark, folder), expected)


def test_infers_schema_per_file(spark, folder, files):
    expected = []
    for file in files:
        header, records = by_hand.parse_csv(file["content"])
        records = [
            record + [""] * len(header)
            for record in records
            if len(record) <= len(header)
        ]
        for index, name in enumerate(header):
            values = [
                record[index]
                for record in records
                if record[index] not in by_hand.NULL_MARKERS
            ]
            is_int = len(values) == len(records) and all(
                re.fullmatch(r" *[+-]?[0-9]+ *", field) for field in values
            )
            is_numeric = records and None not in map(by_hand.decimal, values)
            column = {
                "file_id": file["file_id"],
                "column_no": index + 1,
                "column_name": name,
                "non_null": len(values),
            }
            expected.append(
                {
                    **column,
                    "inferred_type": (
                        "text" if not is_numeric else "integer" if is_int else "float"
                    ),
                }
            )
    assert_same_rows(quality.infer_file_schemas(spark, folder), expected)


@pytest.mark.parametrize(
    "report", [quality.infer_file_schemas, quality.validate_input_files]
)
def test_shuffles_files_table_only_when_small(spark, folder, monkeypatch, report):
    assert get_physical_plan(report(spark, folder)).count("Exchange") == 1
    monkeypatch.setattr("worthcast.sources.workspace._ROW_GROUP_BYTES", 1)
    assert "Exchange" not in get_physical_plan(report(spark, folder))


@pytest.mark.parametrize(
    ("job", "store", "outcome"),
    [
        (uploads.upsert_accounts, uploads.AccountSnapshot, "current_accounts"),
        (uploads.refresh_quote_rollup, uploads.QuoteRollup, "current_rollup"),
    ],
)
def test_merge_handles_interruption_rerun_and_late_files(
    spark, folder, files, tmp_path, request, job, store, outcome
):
    source_dir = Path(tmp_path, "inbox")
    workspace = Workspace(spark, folder, tmp_path / "out", {"upload_files": source_dir})
    write_table_like(source_dir / "first.parquet", folder, "upload_files", files[1::2])
    original_merge = store.merge

    def merge_then_fail(self, batch):
        original_merge(self, batch)
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store, "merge", merge_then_fail)
        job(spark, workspace, deliveries=2)
    job(spark, workspace, deliveries=1)
    write_table_like(source_dir / "second.parquet", folder, "upload_files", files[::2])

    assert_same_rows(
        job(spark, workspace, deliveries=2), request.getfixturevalue(outcome)
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(store, "merge", merge_then_fail)
        assert_same_rows(job(spark, workspace), request.getfixturevalue(outcome))


def test_rescoring_matches_scoring_merged_inputs(spark, folder, merged_folder):
    previous = index_by_key(run_sql(folder, book_sql.PREDICTED_VALUES))
    expected = [
        {
            **row,
            "is_new": key not in previous,
            "previous_value": previous.get(key, {}).get("account_value"),
        }
        for key, row in index_by_key(
            run_sql(merged_folder, book_sql.PREDICTED_VALUES)
        ).items()
    ]
    assert_same_rows(uploads.rescore_after_uploads(spark, folder), expected)
