"""Test request validation against a reference based on Python's JSON parser."""

import random

from tests import by_hand
from tests.support import (
    assert_same_rows,
    index_by_key,
    get_physical_plan,
    read_rows,
    to_records,
    run_sql,
)
from worthcast.operators.requests import parse_requests
from worthcast.plans.accuracy import batch_request_parity
from worthcast.plans.book_sql import raw_predictions_sql
from worthcast.plans.quality import validate_requests

# Synthetic requests, most of them intentionally invalid.
VALUES = r"""1 -0 1.5e-7 1E+2 1e400 0.1000000000000000055511151231257827021181583404541015625 true false null NaN
    Infinity 01 +1 .5 1. 0x1 [1] {"a":1,"a":2} "1" "+.5" "5." "1e3" "1e400" "1d" "1f" "0x1p3" "1_0" "1,0" "" "true"
    "NaN" "Infinity" "1\n" "\t1" "1" "１" "\"1\"" '1' 123456789012345678901234567890123456789012""".split()
REQUEST_BODIES = [
    None,
    "",
    " ",
    "null",
    '{"features": null}',
    '{"features": []}',
    '{"features": {}}',
    '{"features": "{\\"a\\": 1, \\"b\\": 2}"}',
    '{"Features": {"a": 1, "b": 2}}',
    '{"features": {"A": 1, "b ": 2}}',
    '[{"features": {"a": 1, "b": 2}}]',
    '\n{"note": [null], "features": {"b": " 2 ", "a": 1, "c": 3}}\t',
    '{"features": {"a": "x", "b": 2, "a": 1}}',
    '{"features": {"a": 1, "b": 2, "a": "x"}}',
    '{"features": 1, "features": {"a": 1, "b": 2}}',
    '{"features": {"a": 1, "b": 2}, "features": 1}',
    '{"features": {"a": 1, "b": 2, "extra": "x"}}',
    '{"features": {"a": 1, "b": 2,}}',
    '{"features": {"a": 1, "b": 2}} and more',
    '{"features": {"a": 1, "b": 2}}]',
    '{"features": {"a": 1, "b": 2}}, {}',
    '{"features": {"a": 1, /* note */ "b": 2}}',
]


def read_feature_names(data_dir: str) -> list[str]:
    return [
        row["feature"]
        for row in sorted(
            read_rows(data_dir, "model_features"), key=lambda row: row["slot"]
        )
    ]


def test_validation_matches_reference_for_edge_case_and_malformed_bodies(spark):
    rng = random.Random(5)
    valid_body = '{"features": {"a": -1.5e2, "b": "2"}, "n": [true]}'
    positions = rng.choices(range(len(valid_body)), k=1_000)
    fuzzed_bodies = [
        valid_body[:i]
        + rng.choice('{}[]",:\\ 0e.-')
        + valid_body[i + rng.randint(0, 2) :]
        for i in positions
    ]
    bodies = [
        *REQUEST_BODIES,
        *(f'{{"features": {{"a": {value}, "b": 2}}}}' for value in VALUES),
        *fuzzed_bodies,
    ]

    parsed_df = parse_requests(
        spark.createDataFrame(list(enumerate(bodies)), "id int, body string"),
        ["b", "a"],
    )

    for row in to_records(parsed_df):
        verdict, missing, feature_values = by_hand.validate_request(
            bodies[row["id"]], ["b", "a"]
        )
        inputs = [feature_values["b"], feature_values["a"]] if verdict == "ok" else None
        assert (row["verdict"], row["missing"], row["inputs"]) == (
            verdict,
            missing,
            inputs,
        ), bodies[row["id"]]


def test_body_is_parsed_once_without_python_udfs(spark, sample_dir):
    plan = get_physical_plan(
        parse_requests(
            spark.read.parquet(f"{sample_dir}/scoring_requests.parquet"), ["a"]
        )
    )
    assert plan.count("parseJson") == 1
    assert "Python" not in plan


def test_logged_requests_are_deduplicated_and_validated(spark, larger_dir):
    feature_names = read_feature_names(larger_dir)
    bodies = {
        row["request_id"]: row["body"]
        for row in read_rows(larger_dir, "scoring_requests")
    }
    verdicts = {
        key: by_hand.validate_request(body, feature_names)
        for key, body in bodies.items()
    }
    expected = [
        {"request_id": key, "verdict": result[0], "missing": result[1]}
        for key, result in verdicts.items()
    ]
    assert_same_rows(validate_requests(spark, larger_dir), expected)


def test_request_scoring_matches_batch_scoring(spark, awkward_dir):
    responses = index_by_key(batch_request_parity(spark, awkward_dir))
    expected = run_sql(awkward_dir, raw_predictions_sql("test"))

    batch_predictions = [
        {"account_uuid": key, "prediction": row["batch_prediction"]}
        for key, row in responses.items()
    ]
    assert_same_rows(batch_predictions, expected)
    assert {row["status"] for row in responses.values()} == {"success", "error"}
    for row in responses.values():
        expected_response = (
            ("error", None)
            if row["missing_count"]
            else ("success", row["batch_prediction"])
        )
        assert (row["status"], row["request_prediction"]) == expected_response
