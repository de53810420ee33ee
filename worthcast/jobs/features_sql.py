"""DuckDB reference queries used to test the `features` jobs."""

from worthcast.plans.book_sql import (
    FEATURES,
    encodings_sql,
    feature_tables_sql,
    accounts_with_rollups_sql,
)

MEDIAN_ENCODINGS = f"WITH quoted AS MATERIALIZED ({accounts_with_rollups_sql(research=False)}) {encodings_sql('quoted')}"

TRAIN_FEATURES = f"SELECT * EXCLUDE (dataset) FROM ({FEATURES}) WHERE dataset = 'train'"

TEST_FEATURES = f"SELECT * EXCLUDE (dataset, account_value) FROM ({FEATURES}) WHERE dataset = 'test'"

RESEARCH_FEATURES = f"SELECT * EXCLUDE (dataset) FROM ({feature_tables_sql(None, research=True)}) WHERE dataset = 'train'"
