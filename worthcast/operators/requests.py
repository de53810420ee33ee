"""Validation and scoring of JSON requests of the form `{"features": {NAME: number, ...}}`.

All transformations are stateless and shuffle-free, so they work on both batch and streaming DataFrames.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from worthcast.functions.numbers import parse_decimal
from worthcast.functions.sql import join_expressions, quoted, text
from worthcast.models.prediction import predict
from worthcast.models.trees import Ensemble
from worthcast.operators.columns import derive_columns

REJECTION_REASONS = ("malformed", "not_a_number", "missing_features")


def request_body_expr(features: Sequence[str]) -> str:
    """Build a SQL expression that serializes the feature columns as a request at full precision, omitting nulls."""
    payload = (
        f"named_struct('features', struct({join_expressions(map(quoted, features))}))"
    )
    return f"to_json({payload}, map('ignoreNullFields', 'true'))"


def parse_requests(requests_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace `body` with a validation `verdict`, the `missing` features and, if the verdict is `ok`, the `inputs`.

    Values may be numbers, booleans or numeric strings. For duplicate keys the last value is used.
    Spark only supports this through a session setting, which this function enables.
    """
    requests_df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")

    # Spark ignores trailing content after a JSON value. Detect it with a sentinel that must directly follow the body.
    sentinel = uuid.uuid4().hex
    parsed_body = f"""try_parse_json(concat('[', body, ',"{sentinel}"]'))"""
    feature_map = f"""CASE WHEN try_variant_get(_parsed, '$[1]', 'string') = '{sentinel}'
        THEN try_variant_get(_parsed, '$[0].features', 'map<string, variant>') END"""

    decimal_value = parse_decimal("""trim(BOTH '"' FROM json)""")
    numeric_value = (
        f"CASE json WHEN 'true' THEN 1D WHEN 'false' THEN 0D ELSE {decimal_value} END"
    )
    json_map = f"transform_values({feature_map}, (name, value) -> to_json(value))"
    numeric_map = f"transform_values({json_map}, (name, json) -> {numeric_value})"

    feature_names = f"array({join_expressions(map(text, features))})"
    missing_features = f"array_except({feature_names}, map_keys(_numbers))"
    validation_expr = f"""CASE
        WHEN _numbers IS NULL THEN 'malformed'
        WHEN exists(map_values(_numbers), number -> number IS NULL) THEN 'not_a_number'
        WHEN size({missing_features}) > 0 THEN 'missing_features'
        ELSE 'ok' END"""
    output_exprs = {
        "missing": f"if(verdict = 'missing_features', {missing_features}, array())",
        "inputs": f"CASE WHEN verdict = 'ok' THEN transform({feature_names}, name -> _numbers[name]) END",
    }

    for exprs in (
        {"_parsed": parsed_body},
        {"_numbers": numeric_map},
        {"verdict": validation_expr},
        output_exprs,
    ):
        requests_df = derive_columns(requests_df, exprs)
    return requests_df.drop("body", "_parsed", "_numbers")


def score_requests(requests_df: DataFrame, model: Ensemble) -> DataFrame:
    """Replace `body` with `status`, the raw `prediction` and `error`. Invalid requests become error rows."""
    parsed_df = parse_requests(requests_df, model.features)
    input_cols = [expr(f"inputs[{index}]") for index in range(len(model.features))]
    response_cols = {
        "status": expr("if(verdict = 'ok', 'success', 'error')"),
        "prediction": when(expr("verdict = 'ok'"), predict(model, input_cols)),
        "error": expr("nullif(verdict, 'ok')"),
    }
    return parsed_df.withColumns(response_cols).drop("verdict", "missing", "inputs")
