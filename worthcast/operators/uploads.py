"""Parsing of uploaded CSV files, given as one row of `file_id`, `kind`, `exported_at` and `content` per file.

Each file has its own header, so column positions are resolved per file. Parsing needs no shuffle and
never fails on malformed content.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct

from worthcast.domain import ACCOUNT_COLUMNS, KEY, QUOTE_COLUMNS
from worthcast.functions.csv_text import (
    FLAG,
    split_fields,
    split_records,
    cast_field,
    unquote,
)
from worthcast.functions.numbers import INTEGER_PATTERN, parse_decimal
from worthcast.functions.sql import join_expressions, named, text
from worthcast.operators.columns import derive_columns

ACCOUNTS = "accounts"
QUOTES = "quotes"

REQUIRED_COLUMNS = {ACCOUNTS: ACCOUNT_COLUMNS, QUOTES: QUOTE_COLUMNS}
_READ_COLUMNS = {ACCOUNTS: ACCOUNT_COLUMNS, QUOTES: {**QUOTE_COLUMNS, "convert": FLAG}}

# Sort key for an account's records. Greater values are more recent.
RECENCY_COLUMNS = ("exported_at", "file_id", "record_no")


def _parse_files(files_df: DataFrame) -> DataFrame:
    """Replace `content` with its `header` names, its `records`, and the list of missing required columns."""
    header = f"transform({split_fields('get(_lines, 0)')}, field -> {unquote('field')})"
    content_exprs = {
        "header": f"coalesce({header}, array())",
        "records": "slice(_lines, 2, size(_lines))",
    }
    required_cases = " ".join(
        f"WHEN {text(kind)} THEN array({join_expressions(map(text, columns))})"
        for kind, columns in REQUIRED_COLUMNS.items()
    )
    validation_exprs = {
        "missing_columns": f"array_except(CASE kind {required_cases} END, header)"
    }
    for exprs in (
        {"_lines": split_records("content")},
        content_exprs,
        validation_exprs,
    ):
        files_df = derive_columns(files_df, exprs)
    return files_df.drop("content", "_lines")


def validate_files(files_df: DataFrame) -> DataFrame:
    """Check each file of a known kind for required columns, and count records with too few or too many fields."""
    parsed_df = _parse_files(
        files_df.filter(f"kind IN ({join_expressions(map(text, REQUIRED_COLUMNS))})")
    )
    field_counts_df = derive_columns(
        parsed_df,
        {"widths": f"transform(records, record -> size({split_fields('record')}))"},
    )
    validation_exprs = {
        "accepted": "size(missing_columns) = 0",
        "records": "bigint(size(widths))",
        "short_records": "bigint(size(filter(widths, width -> width < size(header))))",
        "long_records": "bigint(size(filter(widths, width -> width > size(header))))",
    }
    return field_counts_df.select(
        "file_id", "kind", "missing_columns", *named(validation_exprs)
    )


def read_records(files_df: DataFrame, kind: str) -> DataFrame:
    """Parse the valid files of one kind into typed records, with a `record_no` and the file's metadata columns.

    Short records are padded with nulls. For quotes, `has_label` indicates whether the file has a `convert` column.
    """
    schema = _READ_COLUMNS[kind]
    index_exprs = {
        f"_place_{name}": f"int(array_position(header, {text(name)})) - 1"
        for name in schema
    }
    metadata_cols = [
        name for name in files_df.columns if name not in ("kind", "content")
    ]

    indexed_df = derive_columns(
        _parse_files(files_df.filter(f"kind = {text(kind)}")),
        {"_width": "size(header)", **index_exprs},
    )
    records_expr = f"CASE WHEN size(missing_columns) = 0 THEN transform(records, record -> {split_fields('record')}) END"
    records_df = indexed_df.selectExpr(
        *metadata_cols,
        "_width",
        *index_exprs,
        f"posexplode({records_expr}) AS (_number, _fields)",
    )

    field_exprs = {name: unquote(f"get(_fields, _place_{name})") for name in schema}
    output_exprs = {
        "record_no": "bigint(_number + 1)",
        **{name: cast_field(name, schema[name]) for name in schema},
    }
    if kind == QUOTES:
        output_exprs["has_label"] = "_place_convert >= 0"
    return derive_columns(
        records_df.filter("size(_fields) <= _width"), field_exprs
    ).select(*metadata_cols, *named(output_exprs))


def get_rejected_records(files_df: DataFrame, kind: str) -> DataFrame:
    """Return the records `read_records` drops, with a `reason`. A rejected file is reported as record 0, its header."""
    file_rejection = "struct(0L AS record_no, 'missing_columns' AS reason, array_join(missing_columns, ', ') AS detail)"
    numbered_records = """transform(records, (record, place) ->
        struct(place + 1L AS record_no, 'too_many_fields' AS reason, record AS detail))"""
    long_records = f"filter({numbered_records}, entry -> size({split_fields('entry.detail')}) > size(header))"
    rejections_expr = f"inline(if(size(missing_columns) > 0, array({file_rejection}), {long_records}))"
    return _parse_files(files_df.filter(f"kind = {text(kind)}")).selectExpr(
        "file_id", rejections_expr
    )


def infer_types(files_df: DataFrame) -> DataFrame:
    """Infer the type of each column in each file, using only that column's values.

    An integer column containing nulls is inferred as `float`, matching tools without nullable integers.
    """
    string_value = cast_field("unquoted", "string")
    valid_rows = f"filter(transform(records, record -> {split_fields('record')}), fields -> size(fields) <= size(header))"
    column_values = f"transform(transform(rows, fields -> {unquote('get(fields, place)')}), unquoted -> {string_value})"
    column_structs = f"""transform(header, (name, place) -> struct(
        place + 1 AS column_no, name AS column_name, size(rows) AS total, array_compact({column_values}) AS given))"""
    inferred_type = f"""CASE
        WHEN total = 0 OR exists(given, field -> {parse_decimal("field")} IS NULL) THEN 'text'
        WHEN size(given) = total AND forall(given, field -> field RLIKE {text(INTEGER_PATTERN)}) THEN 'integer'
        ELSE 'float' END"""
    columns_df = derive_columns(
        _parse_files(files_df), {"rows": valid_rows}
    ).selectExpr("file_id", f"inline({column_structs})")
    output_exprs = {"inferred_type": inferred_type, "non_null": "bigint(size(given))"}
    return columns_df.select(
        "file_id", "column_no", "column_name", *named(output_exprs)
    )


def get_latest_records(records_df: DataFrame) -> DataFrame:
    """Return the latest record for each account. Partial aggregation prevents skew from hot accounts."""
    columns = [
        *RECENCY_COLUMNS,
        *(name for name in records_df.columns if name not in (KEY, *RECENCY_COLUMNS)),
    ]
    latest_record = max_by(struct(*columns), struct(*RECENCY_COLUMNS)).alias("_newest")
    return (
        records_df.filter(f"{KEY} IS NOT NULL")
        .groupBy(KEY)
        .agg(latest_record)
        .select(KEY, "_newest.*")
    )


def deduplicate_exports(files_df: DataFrame) -> DataFrame:
    """Deduplicate exports, assigning each an `export_id` that is stable across re-uploads."""
    export_id = "sha2(concat_ws(':', string(unix_micros(timestamp(exported_at))), content), 256) AS export_id"
    return files_df.selectExpr(export_id, "kind", "content").distinct()
