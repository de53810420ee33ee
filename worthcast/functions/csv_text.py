"""SQL expressions for parsing an entire CSV file (RFC 4180) stored in one string column.

`from_csv` parses one record against a fixed schema; these handle a header and any number of records.
All regex repetition is possessive, which avoids backtracking and stack growth on long fields.
"""

from worthcast.domain import MISSING_VALUE_MARKERS
from worthcast.functions.numbers import parse_decimal
from worthcast.functions.sql import join_expressions, text

# Pseudo-type for a field that is parsed as the integer 0 or 1.
FLAG = "flag"

_FIELD = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def split_records(content: str) -> str:
    """Split file content into records, header first, dropping any byte-order mark and empty lines."""
    without_bom = f"if(startswith({content}, {text(BYTE_ORDER_MARK)}), substr({content}, 2), {content})"
    return f"regexp_extract_all({without_bom}, {text(_RECORD)}, 0)"


def split_fields(record: str) -> str:
    """Split a record into fields, preserving their quotes."""
    return f"regexp_extract_all(concat(',', {record}), {text(f',({_FIELD})')}, 1)"


def unquote(field: str) -> str:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    inner = f"substr({field}, 2, length({field}) - 2)"
    return f"""if({field} LIKE '"%"', replace({inner}, '""', '"'), {field})"""


def cast_field(field: str, data_type: str) -> str:
    """Cast an unquoted field to `data_type`, returning null for missing-value markers and invalid values."""
    if data_type == "string":
        return f"if({field} IN ({join_expressions(map(text, MISSING_VALUE_MARKERS))}), NULL, {field})"
    if data_type == "double":
        return parse_decimal(field)
    if data_type == FLAG:
        return f"(CASE {parse_decimal(field)} WHEN 0 THEN 0 WHEN 1 THEN 1 END)"
    return f"try_cast({field} AS {data_type})"
