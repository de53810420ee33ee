"""Helpers for building Spark SQL identifiers, literals and column expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Format a string as an escaped SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double(value: float) -> str:
    """Format a finite number as a full-precision SQL double literal."""
    return f"({float(value)!r}D)"


def join_expressions(expressions: Iterable[object]) -> str:
    """Join SQL expressions into a comma-separated list."""
    return ", ".join(map(str, expressions))


def named(expressions: Mapping[str, str]) -> list[Column]:
    """Build aliased columns from a mapping of column names to SQL expressions."""
    return [
        expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]


def to_ddl_schema(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from column names and types."""
    return join_expressions(
        f"{quoted(name)} {data_type}" for name, data_type in columns.items()
    )
