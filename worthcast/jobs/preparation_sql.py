"""DuckDB reference queries used to test the `preparation` jobs."""

from worthcast.domain import MISSING_VALUE_MARKERS
from worthcast.plans.book_sql import cleaned_accounts_sql, format_each

CLEANED_ACCOUNTS = cleaned_accounts_sql(research=False)

RESEARCH_ACCOUNTS = f"SELECT * EXCLUDE (dataset) FROM ({cleaned_accounts_sql(research=True)}) WHERE dataset = 'train'"

_NULLIFY_MISSING_TEMPLATE = (
    f"CASE WHEN {{0}} NOT IN {MISSING_VALUE_MARKERS} THEN {{0}} END AS {{0}}"
)
_STRING_COLUMNS = (
    "account_uuid",
    "state",
    "industry",
    "subindustry",
    "business_structure",
    "region",
)

EXPORTED_ACCOUNTS = f"SELECT * REPLACE ({format_each(_NULLIFY_MISSING_TEMPLATE, _STRING_COLUMNS)}) FROM ({CLEANED_ACCOUNTS})"
