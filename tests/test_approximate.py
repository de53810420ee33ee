"""Test that approximate results stay within their stated error bounds."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.support import assert_same_rows, index_by_key, read_rows, to_records, run_sql
from worthcast.domain import INPUT_TABLES
from worthcast.operators import distributions, sketches
from worthcast.plans import approximate, book_sql, exploration_sql


def assert_near_quantile(
    estimate: float | None, values, quantile: float, slack: float = 0.01
) -> None:
    values = sorted(value for value in values if value is not None)
    if not values:
        assert estimate is None
        return
    max_index = len(values) - 1
    assert (
        values[math.floor((quantile - slack) * max_index)]
        <= estimate
        <= values[math.ceil((quantile + slack) * max_index)]
    )


def group_rows(rows: list[dict], *keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


@pytest.fixture(params=["awkward_dir", "larger_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_only_imputed_numeric_values_are_approximate(spark, folder):
    raw = to_records(run_sql(folder, book_sql.categorized_accounts_sql(research=False)))
    cleaned = group_rows(
        to_records(approximate.approx_preprocess_accounts(spark, folder)),
        "dataset",
        "account_uuid",
    )
    datasets = group_rows(raw, "dataset")

    assert len(cleaned) == len(raw)
    for peers in group_rows(
        raw, "dataset", "state", "business_structure", "industry"
    ).values():
        for account in peers:
            (result,) = cleaned[account["dataset"], account["account_uuid"]]
            null_columns = [
                name for name in book_sql.NUMERIC_COLUMNS if account[name] is None
            ]
            assert {**result, **dict.fromkeys(null_columns)} == account
            for name in null_columns:
                source_rows = (
                    peers
                    if any(peer[name] is not None for peer in peers)
                    else datasets[account["dataset"],]
                )
                assert_near_quantile(
                    result[name], (row[name] for row in source_rows), 0.5
                )


def test_approx_median_encodings_are_within_tolerance(spark, folder):
    sql = f"""SELECT * REPLACE ({book_sql.round_to_cents_sql("sum_premium")} AS sum_premium)
        FROM ({book_sql.accounts_with_rollups_sql(research=False)}) WHERE dataset = 'train'"""
    accounts = to_records(run_sql(folder, sql))
    encodings = group_rows(
        to_records(approximate.approx_median_encodings(spark, folder)),
        "encoding",
        "category",
    )

    for column, name in book_sql.ENCODING_SPECS.values():
        measure = "annual_revenue" if name.endswith("revenue") else "sum_premium"
        for (category,), members in group_rows(
            [row for row in accounts if row[column] is not None], column
        ).items():
            (row,) = encodings.pop((name, category))
            assert row["measures"] == sum(
                member[measure] is not None for member in members
            )
            assert_near_quantile(
                row["value"], (member[measure] for member in members), 0.5
            )
    assert not encodings


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    profile = to_records(approximate.approx_distinct_profile(spark, folder))
    tables = {table: read_rows(folder, table) for table in INPUT_TABLES}

    assert len(profile) == 27
    for row in profile:
        values = [record[row["column_name"]] for record in tables[row["table_name"]]]
        valid_values = [
            value
            for value in values
            if isinstance(value, str) or (value is not None and math.isfinite(value))
        ]
        assert (row["row_count"], row["null_count"]) == (
            len(values),
            len(values) - len(valid_values),
        )
        assert row["distinct_estimate"] == pytest.approx(
            len(set(valid_values)), rel=0.03
        )


def test_all_missing_column_has_zero_distinct_count(spark):
    df = spark.sql(
        "SELECT double('NaN') AS x, '' AS empty, explode(array(0D, -0D)) AS zero"
    )
    estimates_df = sketches.estimate_distinct(df).select(
        "column_name", "distinct_estimate"
    )
    assert dict(estimates_df.collect()) == {"x": 0, "empty": 1, "zero": 1}


def test_approx_premium_quartiles_are_within_tolerance(spark, folder):
    quotes = group_rows(
        to_records(run_sql(folder, book_sql.TRAINING_QUOTES)), "account_uuid"
    )
    actual = index_by_key(approximate.approx_premium_quartiles(spark, folder))

    assert actual.keys() == {key for (key,) in quotes} - {None}
    for key, row in actual.items():
        premiums = [
            quote["premium"] for quote in quotes[key,] if quote["premium"] is not None
        ]
        assert (row["premiums"], row["iqr_premium"]) == (
            len(premiums),
            row["p75"] - row["p25"] if premiums else None,
        )
        assert_near_quantile(row["p25"], premiums, 0.25)
        assert_near_quantile(row["p75"], premiums, 0.75)


def test_decile_edges_are_within_tolerance_and_counts_are_exact(spark, folder):
    labels = [
        round(row["account_value"], 2)
        for row in to_records(run_sql(folder, book_sql.ACCOUNT_LABELS))
    ]
    deciles = index_by_key(approximate.approx_label_deciles(spark, folder), "decile")

    assert sorted(deciles) == list(range(1, 10))
    for decile, row in deciles.items():
        assert_near_quantile(row["edge"], labels, decile / 10, slack=0.005)
        assert (row["accounts"], row["at_or_below"]) == (
            len(labels),
            sum(label <= row["edge"] for label in labels),
        )


def test_empty_labels_return_no_deciles(spark, empty_dir):
    assert approximate.approx_label_deciles(spark, empty_dir).count() == 0


def test_finds_all_heavy_hitter_accounts(spark, folder):
    counts = Counter(
        row["account_uuid"]
        for row in read_rows(folder, "quotes_train")
        if row["account_uuid"]
    )
    expected = [
        {"account_uuid": key, "quotes_estimate": count, "keyed_quotes": counts.total()}
        for key, count in counts.items()
        if count >= counts.total() / 1_000
    ]
    assert_same_rows(approximate.approx_heavy_accounts(spark, folder), expected)


def assert_close_curves(estimated, exact) -> None:
    estimates = group_rows(to_records(estimated), "column_name", "point")
    for curve in group_rows(to_records(exact), "column_name").values():
        peak = max(point["density"] for point in curve)
        for point in curve:
            (estimate,) = estimates.pop((point["column_name"], point["point"]))
            assert estimate["density"] == pytest.approx(
                point["density"], abs=peak / 1_000
            )
    assert not estimates


def test_approx_density_curves_are_within_tolerance(spark, folder):
    exact = run_sql(folder, exploration_sql.LOG_DENSITY_CURVES)
    assert_close_curves(approximate.approx_density_curves(spark, folder), exact)


def test_approx_density_handles_narrow_spike_between_grid_points(spark):
    df = spark.range(50_000).selectExpr(
        "'x' AS column_name", "if(id < 2, 100 * id, 50.1 + id / 1e6) AS value"
    )
    assert_close_curves(
        *(
            distributions.compute_density_curves(df, 200, exact=exact)
            for exact in (False, True)
        )
    )


def test_constant_column_has_histogram_but_no_density_curve(spark):
    df = spark.range(5).selectExpr("'x' AS column_name", "3D AS value")
    bins = distributions.compute_histograms(df, 2).orderBy("bin").collect()
    assert bins == [("x", 0, 2.5, 3.0, 0), ("x", 1, 3.0, 3.5, 5)]
    assert distributions.compute_density_curves(df, 10).count() == 0


def test_histogram_matches_numpy_on_bin_edges(spark):
    values = np.linspace(0.1, 0.7, 31).tolist() + [step / 100 for step in range(10, 70)]
    df = spark.createDataFrame(
        [("x", value) for value in values], "column_name string, value double"
    )
    counts = [
        row["count"]
        for row in distributions.compute_histograms(df, 30).orderBy("bin").collect()
    ]
    assert counts == np.histogram(values, 30)[0].tolist()
