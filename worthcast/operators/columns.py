"""Helpers for selecting, deriving and reshaping columns."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from worthcast.errors import MissingColumnsError
from worthcast.functions.numbers import finite_or_null
from worthcast.functions.sql import quoted, text

_TYPES_BY_KIND = {"number": NumericType, "text": StringType}


def derive_columns(df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Add or replace columns from SQL expressions in a single projection."""
    return df.withColumns({name: F.expr(expr) for name, expr in exprs.items()})


def get_existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the column names in `names` that exist in `df`."""
    columns = set(df.columns)
    return [name for name in names if name in columns]


def get_missing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the column names in `names` that are missing from `df`."""
    columns = set(df.columns)
    return [name for name in names if name not in columns]


def require_columns(df: DataFrame, names: Iterable[str], table_name: str) -> None:
    """Raise `MissingColumnsError` if any required columns are missing, listing all of them."""
    if missing := get_missing_columns(df, names):
        raise MissingColumnsError(table_name, missing)


def get_columns_by_type(
    df: DataFrame, kind: str, exclude: Iterable[str] = ()
) -> list[str]:
    """Return the names of the `number` or `text` columns in schema order, omitting those in `exclude`."""
    schema = df.drop(*exclude).schema
    return [
        field.name
        for field in schema
        if isinstance(field.dataType, _TYPES_BY_KIND[kind])
    ]


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null, since Spark sorts and compares them like ordinary numbers."""
    float_columns = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    return derive_columns(
        df, {name: finite_or_null(quoted(name)) for name in float_columns}
    )


def melt(
    df: DataFrame,
    columns: Sequence[str],
    id_columns: Sequence[str] = (),
    value_column: str = "value",
) -> DataFrame:
    """Unpivot `columns` into rows of `column_name` and value, so all of them can be processed in one scan."""
    return df.unpivot(
        [*map(quoted, id_columns)], [*map(quoted, columns)], "column_name", value_column
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_tag(dfs: Mapping[str, DataFrame], tag_column: str) -> DataFrame:
    """Union named DataFrames, adding a leading `tag_column` with the name of each row's source."""
    return union_all(
        df.selectExpr(f"{text(name)} AS {quoted(tag_column)}", "*")
        for name, df in dfs.items()
    )
