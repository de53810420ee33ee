"""Test rollups, derived features and encodings against hand-computed expected values."""

import random
import statistics

import pytest

from tests.support import index_by_key, get_physical_plan
from worthcast.domain import LABELLED_QUOTE_COLUMNS
from worthcast.errors import MissingColumnsError
from worthcast.functions.numbers import mean_of_rates, money_sum, round_money
from worthcast.functions.sql import named, to_ddl_schema
from worthcast.operators.encoding import fit_encodings
from worthcast.operators.features import (
    DERIVED_FEATURES,
    Batch,
    add_derived_features,
    add_encoded_features,
)
from worthcast.operators.rollups import roll_up_quotes

QUOTES = [
    ("a", "GL", 100.0, "x", 1),
    ("a", "GL", 200.0, "y", 0),
    ("a", "WC", 400.0, "x", 1),
    ("a", None, 700.0, "x", 0),
    ("b", "GL", 50.0, "x", 0),
    ("c", "GL", float("nan"), None, 1),
    (None, "GL", 10.0, "x", 1),
    *[("hot", None, None, None, None)] * 30,
]


def test_rollup(spark, limits):
    accounts = index_by_key(
        roll_up_quotes(
            spark.createDataFrame(QUOTES, to_ddl_schema(LABELLED_QUOTE_COLUMNS))
        )
    )
    expected = {
        "account_value": [500, 0, 0, 0],
        "num_quotes": [3, 1, 1, 0],
        "total_quotes": [4, 1, 0, 0],
        "num_products_requested": [2, 1, 1, 0],
        "num_carriers": [2, 1, 0, 0],
        "sum_premium": [1400, 50, 0, 0],
        "avg_premium": [350, 50, None, None],
        "premium_range": [600, 0, None, None],
        "iqr_premium": [300, 0, None, None],
        "carrier_diversity": [0.5, 1, 0, 0],
        "carrier_concentration": [0.75, 1, None, None],
        "product_concentration": [0.5, 1, 1, None],
    }
    assert {
        name: [row[name] for _, row in sorted(accounts.items())] for name in expected
    } == expected


def test_unskewed_rollup_uses_one_shuffle_and_no_python_udfs(spark, sample_dir):
    rollup_df = roll_up_quotes(spark.read.parquet(f"{sample_dir}/quotes_test.parquet"))
    plan = get_physical_plan(rollup_df)
    assert plan.count("Exchange") == 1
    assert "Python" not in plan
    assert "Expand" not in plan
    assert "account_value" not in rollup_df.columns


def test_money_sum_is_exact_regardless_of_partitioning(spark):
    cents = [random.Random(seed).randrange(10**9) for seed in range(500)]
    amounts_df = spark.createDataFrame([(value / 100,) for value in cents], "x double")
    for num_partitions in (1, 7):
        assert (
            amounts_df.repartition(num_partitions).selectExpr(money_sum("x")).first()[0]
            == sum(cents) / 100
        )


def test_mean_of_rates_is_independent_of_partitioning(spark):
    values = [random.Random(seed).uniform(0.01, 1) for seed in range(500)]
    rates_df = spark.createDataFrame([(value,) for value in values], "x double")
    for num_partitions in (1, 7):
        assert rates_df.repartition(num_partitions).selectExpr(
            mean_of_rates("x")
        ).first()[0] == statistics.fmean(values)


def test_money_sum_preserves_fractional_cents_and_large_amounts(spark):
    amounts_df = spark.createDataFrame(
        [(0.001, 1e307), (0.002, 1e307)], "small double, huge double"
    )
    assert amounts_df.selectExpr(money_sum("small"), money_sum("huge")).first() == (
        0.003,
        2e307,
    )


def test_round_money_rounds_half_to_even(spark):
    round_exprs = map(round_money, ("0.125D", "0.135D", "1.015D", "3D - 0.875D"))
    assert spark.range(1).selectExpr(*round_exprs).first() == (0.12, 0.14, 1.01, 2.12)


def test_non_finite_derived_features_are_null(spark):
    input_exprs = {
        "annual_revenue": "-1D",
        "total_payroll": "1D",
        "num_employees": "-1D",
        "max_premium": "1e308",
    }
    input_exprs |= dict.fromkeys(
        ("num_quotes", "num_products_requested", "sum_premium", "avg_premium"), "2"
    )
    derived = add_derived_features(spark.range(1).select(*named(input_exprs))).first()
    assert {name for name in DERIVED_FEATURES if derived[name] is not None} == {
        "log_total_payroll",
        "quotes_per_million_revenue",
        "premium_per_quote",
        "avg_x_nproducts",
    }


@pytest.mark.parametrize(
    ("training", "fallback", "expected"),
    [
        (True, "median", 10),
        (False, "median", 30),
        (True, "mean", 20),
        (True, "zero", 0),
        (True, None, None),
    ],
)
def test_encoding_fallback_aggregates_accounts_in_training_and_categories_in_scoring(
    spark, training, fallback, expected
):
    rows = [("p", 10.0), ("p", 10.0), ("p", 10.0), ("q", 50.0), (None, 99.0)]
    constants = (
        "'x' AS business_structure",
        "'x' AS industry",
        "'x' AS subindustry",
        "1D AS annual_revenue",
    )
    accounts_df = (
        spark.createDataFrame(rows, "region string, sum_premium double")
        .selectExpr("*", *constants)
        .checkpoint()
    )
    encoded_df = add_encoded_features(
        accounts_df,
        fit_encodings(accounts_df).checkpoint(),
        training=training,
        fallback=fallback,
    )
    assert (
        encoded_df.filter("region IS NULL").first().state_premium_sum_encoded
        == expected
    )


def test_imputed_count_can_be_fractional(spark):
    features_df = spark.createDataFrame(
        [("a", 1), ("b", 2), ("c", None)], "account_uuid string, num_quotes bigint"
    )
    assert (
        index_by_key(Batch.of(features_df, ["num_quotes"]).inputs())["c"]["num_quotes"]
        == 1.5
    )


def test_error_lists_all_missing_model_features(spark):
    features_df = spark.createDataFrame([], "account_uuid string, b double")
    with pytest.raises(MissingColumnsError, match="a, c"):
        Batch.of(features_df, ["a", "b", "c"])
