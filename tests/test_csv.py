"""Test that CSV files round-trip losslessly and can replace the Parquet inputs."""

import random

import pytest

from tests.support import assert_same_rows, to_records, settings
from worthcast.domain import MISSING_VALUE_MARKERS
from worthcast.sources.csv import apply_types, read_csv, read_written_csv, write_csv
from worthcast.sources.workspace import Workspace


def make_edge_case_rows() -> list[dict]:
    # Synthetic text, intentionally garbled.
    rng = random.Random(3)
    fragments = [
        '"',
        '""',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "a",
        "é",
        "\U0001f600",
        "\ufeff",
        "\0",
        "'",
    ]
    texts = [None, *MISSING_VALUE_MARKERS, "x" * 100_000, *fragments]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(2, 6))) for _ in range(1_500)
    ]
    numbers = [None, 0.1 + 0.2, -1e-300, 2.5e10, 5e-324]
    return [
        {"first": text, "x": rng.choice(numbers), "last": rng.choice(texts)}
        for text in texts
    ]


def nullify_missing_markers(rows: list[dict]) -> list[dict]:
    return [
        {
            name: None if value in MISSING_VALUE_MARKERS else value
            for name, value in row.items()
        }
        for row in rows
    ]


def test_round_trip_preserves_strings_and_numbers(spark, tmp_path):
    rows = make_edge_case_rows()
    df = spark.createDataFrame(rows, "first string, x double, last string")
    write_csv(df, str(tmp_path / "out"))
    reloaded_df = read_written_csv(spark, str(tmp_path / "out"))
    assert_same_rows(reloaded_df.drop("x"), df.drop("x"))
    assert_same_rows(
        apply_types(reloaded_df, dict(df.dtypes)), nullify_missing_markers(rows)
    )


def test_rerun_overwrites_files_and_writes_null_as_empty_field(spark, tmp_path):
    for value in ("old", "new"):
        write_csv(
            spark.sql(f"SELECT '{value}' AS a, string(NULL) AS b, 'x,y' AS c"),
            str(tmp_path / "out"),
        )
    assert [file.read_text() for file in (tmp_path / "out").glob("*.csv")] == [
        'a,b,c\nnew,,"x,y"\n'
    ]


def test_resolves_columns_by_name_and_infers_undeclared_types(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes(
        b'score,premium,carrier_id,note\r\n1,"$1,200",007,5\r\nN/A, 2.5 ,NULL,five\r\n'
    )
    df = read_csv(
        spark, str(tmp_path / "in.csv"), {"carrier_id": "string", "premium": "double"}
    )
    assert to_records(df) == [
        {"score": 1.0, "premium": None, "carrier_id": "007", "note": "5"},
        {"score": None, "premium": 2.5, "carrier_id": None, "note": "five"},
    ]


def test_strips_byte_order_mark_from_header(spark, tmp_path):
    (tmp_path / "in.csv").write_text('"a","b"\nx,y\n', encoding="utf-8-sig")
    assert to_records(read_csv(spark, str(tmp_path / "in.csv"))) == [
        {"a": "x", "b": "y"}
    ]


def test_workspace_supports_csv_output_path(spark, tmp_path):
    workspace = Workspace(
        spark, tmp_path, tmp_path, {"totals": tmp_path / "totals.csv"}
    )
    df = spark.sql(
        "SELECT 'a' AS name, 7 AS rank, 8L AS accounts, 0.5D AS share, true AS best"
    )
    assert workspace.write("totals", df).collect() == df.collect()


@pytest.mark.parametrize("note", ['a, "b"', "two\nlines"])
def test_large_file_is_partitioned_and_staged_as_parquet_if_multiline(
    spark, tmp_path, note
):
    escaped_note = note.replace('"', '""')
    (tmp_path / "in.csv").write_text(
        "number,note\n"
        + "".join(f'{number},"{escaped_note}"\n' for number in range(5_000))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 10_000}):
        df = read_csv(spark, str(tmp_path / "in.csv"))
        assert_same_rows(
            df, [{"number": float(number), "note": note} for number in range(5_000)]
        )
        assert df.rdd.getNumPartitions() > 1
    assert df.inputFiles()[0].endswith(".parquet" if "\n" in note else ".csv")
