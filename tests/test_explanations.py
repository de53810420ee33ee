"""Test that explanation reports are consistent with a batch's Shapley values."""

from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest

from tests import by_hand
from tests.support import assert_same_rows, index_by_key, read_rows, to_records, run_sql
from worthcast.jobs.studies import analyze_model
from worthcast.operators.evaluation import add_residuals, compute_high_error_rates
from worthcast.plans import accuracy_sql, book_sql, explanations
from worthcast.sources.workspace import Workspace


@pytest.fixture(scope="module")
def slots(awkward_dir) -> dict[str, int]:
    return {
        row["feature"]: row["slot"] for row in read_rows(awkward_dir, "model_features")
    }


@pytest.fixture(scope="module")
def accounts(spark, awkward_dir, slots) -> dict[str, list[dict]]:
    """Return Shapley rows grouped by account and sorted by descending absolute contribution."""
    rows = to_records(explanations.shapley_values(spark, awkward_dir))
    rows_by_account = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (-abs(row["contribution"]), slots[row["feature"]])
    ):
        rows_by_account[row["account_uuid"]].append(row)
    return rows_by_account


def get_feature_values(accounts: dict, feature: str, column: str) -> np.ndarray:
    return np.array(
        [
            row[column]
            for key in sorted(accounts)
            for row in accounts[key]
            if row["feature"] == feature
        ]
    )


def test_contributions_sum_to_prediction_and_match_reference_shapley_values(
    awkward_dir, accounts
):
    totals = [
        {
            "account_uuid": key,
            "prediction": rows[0]["base_value"]
            + sum(row["contribution"] for row in rows),
        }
        for key, rows in accounts.items()
    ]
    assert_same_rows(totals, run_sql(awkward_dir, book_sql.raw_predictions_sql("test")))

    trees = by_hand.build_trees(read_rows(awkward_dir, "model_trees"))
    rows = accounts["test-042"]
    expected = by_hand.shapley_values(
        trees, {row["feature"]: row["feature_value"] for row in rows}
    )
    assert {row["feature"]: row["contribution"] for row in rows} == pytest.approx(
        expected, abs=1e-9
    )


def test_waterfall_accumulates_from_base_value_to_prediction(
    spark, awkward_dir, accounts
):
    expected = []
    for key, rows in accounts.items():
        other_step = {
            "feature": "other",
            "feature_value": None,
            "contribution": sum(r["contribution"] for r in rows[9:]),
        }
        steps = [
            *({name: row[name] for name in other_step} for row in rows[:9]),
            other_step,
        ]
        totals = list(
            accumulate(
                (step["contribution"] for step in steps), initial=rows[0]["base_value"]
            )
        )
        expected += [
            {"account_uuid": key, "step": n, **s, "running_total": totals[n]}
            for n, s in enumerate(steps, 1)
        ]
    assert_same_rows(explanations.shapley_waterfall(spark, awkward_dir), expected)


def test_summary_reports_contribution_statistics_per_feature(
    spark, awkward_dir, accounts, slots
):
    contributions = {
        feature: get_feature_values(accounts, feature, "contribution")
        for feature in slots
    }
    ranked_features = sorted(
        slots,
        key=lambda feature: (-np.abs(contributions[feature]).mean(), slots[feature]),
    )
    quantiles = {
        "min_contribution": 0,
        "p25": 0.25,
        "p50": 0.5,
        "p75": 0.75,
        "max_contribution": 1,
    }
    expected = [
        {
            "feature": feature,
            "mean_abs_contribution": np.abs(contributions[feature]).mean(),
            "mean_contribution": contributions[feature].mean(),
            **{
                name: np.quantile(contributions[feature], quantile)
                for name, quantile in quantiles.items()
            },
            "rank": rank,
        }
        for rank, feature in enumerate(ranked_features, 1)
    ]
    assert_same_rows(explanations.shapley_summary(spark, awkward_dir), expected)


def test_dependence_report_flags_imputed_values(spark, awkward_dir, accounts):
    inputs_sql = f"FROM ({book_sql.UNPIVOTED_INPUTS}) WHERE dataset = 'test' AND feature = 'avg_x_nproducts' ORDER BY ALL"
    pairs = zip(
        to_records(run_sql(awkward_dir, inputs_sql)),
        get_feature_values(accounts, "avg_x_nproducts", "contribution"),
    )
    expected = [
        {
            "account_uuid": row["account_uuid"],
            "feature_value": row["filled"],
            "contribution": contribution,
            "was_filled": row["value"] is None,
        }
        for row, contribution in pairs
    ]
    assert_same_rows(explanations.shapley_dependence(spark, awkward_dir), expected)


def test_interaction_strength_is_weighted_mean_of_absolute_bin_correlations(
    spark, awkward_dir, accounts
):
    sorted_indices = get_feature_values(
        accounts, "avg_x_nproducts", "feature_value"
    ).argsort(kind="stable")
    contributions = get_feature_values(accounts, "avg_x_nproducts", "contribution")
    partners = index_by_key(
        explanations.shapley_interaction_partner(spark, awkward_dir), "partner"
    )

    assert len(partners) == 36
    for partner, row in partners.items():
        values = get_feature_values(accounts, partner, "feature_value")
        bins = [
            indices
            for indices in (sorted_indices[:50], sorted_indices[50:])
            if np.ptp(values[indices]) > 0
        ]
        weighted_sum = sum(
            abs(np.corrcoef(values[indices], contributions[indices])[0, 1])
            * len(indices)
            for indices in bins
        )
        assert row["strength"] == pytest.approx(weighted_sum / len(sorted_indices))


def test_analyze_model_explains_each_account_and_writes_reports(
    spark, awkward_dir, accounts, tmp_path
):
    expected = [
        {
            "account_uuid": key,
            "prediction": top_row["base_value"]
            + top_row["contribution"]
            + sum(row["contribution"] for row in other_rows),
            "base_value": top_row["base_value"],
            "top_feature": top_row["feature"],
            "top_contribution": top_row["contribution"],
            "other_contributions": sum(row["contribution"] for row in other_rows),
        }
        for key, (top_row, *other_rows) in accounts.items()
    ]
    assert_same_rows(
        analyze_model(spark, Workspace(spark, awkward_dir, tmp_path)), expected
    )
    assert len(list((tmp_path / "reports").iterdir())) == 7
    report_df = spark.read.parquet(f"{tmp_path}/reports/high_error_by_segment")
    assert_same_rows(
        report_df, run_sql(awkward_dir, accuracy_sql.HIGH_ERROR_BY_SEGMENT)
    )


def test_flags_high_errors_and_skips_missing_segment_columns(spark):
    pairs = [(100.0, 125.0), (100.0, 126.0), (0.0, 5.0), (0.0, 0.0), (-10.0, 90.0)]
    residuals_df = add_residuals(
        spark.createDataFrame(pairs, "account_value double, prediction double")
    )

    assert [row.high_error for row in residuals_df.collect()] == [
        False,
        True,
        True,
        False,
        False,
    ]
    assert compute_high_error_rates(residuals_df).count() == 0
    with_region_df = residuals_df.selectExpr("*", "'West' AS region")
    assert compute_high_error_rates(with_region_df).collect() == [
        ("region", "West", 5, 2, 40.0, 1)
    ]


def test_selected_account_explanations_match_full_batch(
    spark, awkward_dir, accounts, caplog
):
    keys = ["test-042", "test-003", "test-042", "TEST-007", None]
    expected = [
        row
        | {
            "rank": rank,
            "prediction": row["base_value"]
            + sum(r["contribution"] for r in accounts[key]),
        }
        for key in keys[:2]
        for rank, row in enumerate(accounts[key], 1)
    ]
    assert_same_rows(
        explanations.explain_named_accounts(spark, awkward_dir, "test", keys), expected
    )
    assert "['TEST-007', None]" in caplog.text

    first_steps_df = explanations.shapley_waterfall(
        spark, awkward_dir, keys=keys
    ).filter("step = 1")
    top_features = {key: accounts[key][0]["feature"] for key in keys[:2]}
    assert (
        dict(first_steps_df.select("account_uuid", "feature").collect()) == top_features
    )


def test_explains_worst_predictions_by_default(spark, awkward_dir, slots):
    actual_df = (
        explanations.explain_named_accounts(spark, awkward_dir)
        .groupBy("account_uuid", "prediction")
        .count()
    )
    expected_sql = f"SELECT account_uuid, prediction, {len(slots)} AS count FROM ({accuracy_sql.WORST_PREDICTIONS})"
    assert_same_rows(actual_df, run_sql(awkward_dir, expected_sql))


def test_effect_by_decile_aggregates_contributions(spark, awkward_dir, accounts, slots):
    expected = []
    for feature in slots:
        values, contributions = (
            get_feature_values(accounts, feature, column)
            for column in ("feature_value", "contribution")
        )
        deciles = (
            10 * (values.round(6)[:, None] > values.round(6)).sum(axis=1) // len(values)
        )
        for decile in set(deciles.tolist()):
            decile_values = values[deciles == decile]
            effects = contributions[deciles == decile]
            stats = {
                "min_value": decile_values.min(),
                "max_value": decile_values.max(),
                "mean_contribution": effects.mean(),
            }
            stats |= {
                "min_contribution": effects.min(),
                "max_contribution": effects.max(),
            }
            expected.append(
                {
                    "feature": feature,
                    "decile": decile,
                    "accounts": len(decile_values),
                    **stats,
                }
            )
    assert_same_rows(
        explanations.shapley_effect_by_decile(spark, awkward_dir), expected
    )
