"""Read and write CSV files with a header and RFC 4180 quoting."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from worthcast.functions.csv_text import BYTE_ORDER_MARK, cast_field
from worthcast.functions.numbers import parse_decimal
from worthcast.functions.sql import quoted
from worthcast.operators.columns import derive_columns
from worthcast.runtime import materialize_as_parquet

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Cap the file size because a multiline CSV file is not splittable and is read by a single task.
_RECORDS_PER_FILE = 1_000_000
_FIELD_PATTERN = '(?:(?:"[^"]*+")++|(?!")[^,]*+)'
_COMPLETE_RECORD_PATTERN = (
    rf"\A{BYTE_ORDER_MARK}?+{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite the directory at `path` with CSV files. Nulls are written as empty fields."""
    df.write.mode("overwrite").options(
        **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=_RECORDS_PER_FILE
    ).csv(path)


def read_written_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `write_csv` as string columns, exactly as written."""
    # Use a nullValue that matches no field, so only unquoted empty fields are null and quoted ones stay empty strings.
    return spark.read.options(
        **_CSV_OPTIONS, lineSep="\n", multiLine=True, nullValue=uuid.uuid4().hex
    ).csv(path)


def read_csv(
    spark: SparkSession, path: str, column_types: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, applying `column_types` by name.

    If a parallel scan finds that every line is a complete record, the files are read in splits. If a quoted field
    spans lines, each file must be read by a single task, so the data is parsed once and materialized as Parquet.
    """
    is_multiline = (
        not spark.read.text(path)
        .filter(~col("value").rlike(_COMPLETE_RECORD_PATTERN))
        .isEmpty()
    )
    raw_df = spark.read.options(
        **_CSV_OPTIONS, multiLine=is_multiline, enforceSchema=False
    ).csv(path)
    raw_df = materialize_as_parquet(raw_df) if is_multiline else raw_df
    bom_renames = {
        name: name[1:].strip('"')
        for name in raw_df.columns[:1]
        if name.startswith(BYTE_ORDER_MARK)
    }
    return apply_types(raw_df.withColumnsRenamed(bom_renames), column_types or {})


def apply_types(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Cast string columns, converting missing-value markers and unparseable values to null.

    A column without a declared type is inferred as double if all its values are numeric, which requires a scan.
    """
    column_types = dict(column_types)
    if untyped_columns := [name for name in df.columns if name not in column_types]:
        numeric_checks = (
            f"count({cast_field(name, 'string')}) = count({parse_decimal(name)})"
            for name in map(quoted, untyped_columns)
        )
        for name, is_numeric in zip(
            untyped_columns, df.selectExpr(*numeric_checks).first()
        ):
            column_types[name] = "double" if is_numeric else "string"
    return derive_columns(
        df, {name: cast_field(quoted(name), column_types[name]) for name in df.columns}
    )
