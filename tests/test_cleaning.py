"""Test cleaning rules against hand-computed expected values."""

from tests.support import index_by_key
from worthcast.operators.cleaning import (
    RESEARCH_POLICY,
    clean_accounts,
    fit_fill_values,
    impute_headcount,
)

REGIONS = {"CA": "West", "NY": "Northeast"}


def create_df_with_ids(spark, rows, schema):
    return spark.createDataFrame(
        [(row_id, *row) for row_id, row in enumerate(rows)], f"id int, {schema}"
    )


def column(table, name):
    return [row[name] for _, row in sorted(index_by_key(table, "id").items())]


def test_state_mode_includes_aliases_and_imputed_state_has_no_region(spark):
    accounts_df = create_df_with_ids(
        spark,
        [(state,) for state in ("California", "CA", "NY", "NY", "PR", None)],
        "state string",
    )
    cleaned = clean_accounts(accounts_df, REGIONS).toArrow()
    assert column(cleaned, "state") == ["CA", "CA", "NY", "NY", "PR", "CA"]
    assert column(cleaned, "region") == [
        "West",
        "West",
        "Northeast",
        "Northeast",
        None,
        None,
    ]


def test_research_policy_imputes_state_before_region_and_labels_missing_structure(
    spark,
):
    accounts_df = create_df_with_ids(
        spark, [("NY", "LLC"), (None, None)], "state string, business_structure string"
    )
    cleaned = index_by_key(clean_accounts(accounts_df, REGIONS, RESEARCH_POLICY), "id")
    assert cleaned[1] == {
        "id": 1,
        "state": "NY",
        "business_structure": "Not sure yet",
        "region": "Northeast",
    }


def test_imputes_group_median_with_fallback_to_pre_imputation_global_median(spark):
    rows = [("g", 1.0), ("g", 2.0), ("g", None), ("h", 10.0), ("i", float("nan"))]
    cleaned_df = clean_accounts(
        create_df_with_ids(spark, rows, "industry string, annual_revenue double"),
        REGIONS,
    )
    assert column(cleaned_df, "annual_revenue") == [1.0, 2.0, 1.5, 10.0, 2.0]


def test_skips_steps_for_missing_columns_and_preserves_extra_columns(spark):
    accounts_df = create_df_with_ids(
        spark,
        [(1.0, "x"), (None, None)],
        "annual_revenue double, `broker's note.1` string",
    )
    assert clean_accounts(accounts_df, REGIONS).collect() == accounts_df.collect()


def test_all_null_column_stays_null(spark):
    rows = [(None, None, 1.0), (None, None, None)]
    cleaned_df = clean_accounts(
        create_df_with_ids(
            spark, rows, "state string, total_payroll double, num_employees double"
        ),
        REGIONS,
    )
    expected = {
        "id": 1,
        "state": None,
        "total_payroll": None,
        "num_employees": 1,
        "region": None,
    }
    assert index_by_key(cleaned_df, "id")[1] == expected


def test_fitted_fill_values_override_batch_statistics(spark):
    schema = "state string, annual_revenue double"
    fill_values = fit_fill_values(
        create_df_with_ids(spark, [("CA", 10.0), ("CA", 20.0), ("NY", 90.0)], schema)
    )
    batch_df = create_df_with_ids(
        spark, [(None, None), ("TX", None), ("TX", 7.0)], schema
    )
    assert column(
        clean_accounts(batch_df, REGIONS, fills=fill_values), "annual_revenue"
    ) == [15.0, 20.0, 7.0]


def test_headcount_imputation_follows_fallback_order(spark):
    rows = [
        ("Corp", 4.0),
        ("Corp", 10.0),
        ("Corp", None),
        ("Individual", None),
        ("Trust", None),
        (None, None),
    ]
    imputed = impute_headcount(
        create_df_with_ids(
            spark, rows, "business_structure string, num_employees double"
        )
    ).toArrow()
    assert column(imputed, "num_employees") == [4, 10, 7, 0, 4, 0]
    assert column(imputed, "source")[1:] == [
        "given",
        "structure_median",
        "individual",
        "global_median",
        "no_structure",
    ]
