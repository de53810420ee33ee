"""Table and column names, schemas and lookup values for the insurance data."""

KEY = "account_uuid"
LABEL = "account_value"

TRAIN = "train"
TEST = "test"
DATASETS = (TRAIN, TEST)
INPUT_TABLES = ("accounts_train", "accounts_test", "quotes_train", "quotes_test")

# Input table schemas: required columns and their types, in their usual order.
ACCOUNT_COLUMNS = {
    KEY: "string",
    "state": "string",
    "industry": "string",
    "subindustry": "string",
    "year_established": "double",
    "annual_revenue": "double",
    "total_payroll": "double",
    "business_structure": "string",
    "num_employees": "double",
}
QUOTE_COLUMNS = {
    KEY: "string",
    "product": "string",
    "premium": "double",
    "carrier_id": "string",
}
LABELLED_QUOTE_COLUMNS = {**QUOTE_COLUMNS, "convert": "int"}
REQUEST_COLUMNS = {"request_id": "bigint", "received_at": "timestamp", "body": "string"}

ACCOUNT_CATEGORICAL_COLUMNS = ("state", "industry", "subindustry", "business_structure")
ACCOUNT_NUMERIC_COLUMNS = (
    "year_established",
    "annual_revenue",
    "total_payroll",
    "num_employees",
)

# Grouping columns for reports on predictions and prediction errors.
SEGMENTS = ("industry", "region", "business_structure")

UNKNOWN_INDUSTRY = "Unknown"
UNKNOWN_STRUCTURE = "Not sure yet"
SOLE_TRADER = "Individual"

# CSV field values that are treated as null.
MISSING_VALUE_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
)

# Long-form state names that applicants enter instead of a state code.
STATE_ALIASES = {
    "California": "CA",
    "Florida": "FL",
    "New York": "NY",
    "Oregon": "OR",
    "PA - Pennsylvania": "PA",
    "Washington DC": "DC",
}
