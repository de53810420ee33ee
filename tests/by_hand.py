"""Naive pure-Python reference implementations of logic that cannot be expressed in SQL."""

import csv
import io
import json
import math
import re
from collections.abc import Iterator, Mapping
from itertools import combinations

NULL_MARKERS = {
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
}


def build_trees(model_trees: list[dict]) -> dict[int, dict]:
    """Index each tree's nodes by node ID, keeping the trees in boosting order."""
    sorted_trees = sorted(model_trees, key=lambda tree: tree["tree_id"])
    return {
        tree["tree_id"]: {node["node"]: node for node in tree["nodes"]}
        for tree in sorted_trees
    }


def _next_node(node: dict, inputs: Mapping) -> int:
    value = inputs[node["feature"]]
    return (
        node["yes_node"]
        if value is not None and value < node["threshold"]
        else node["no_node"]
    )


def find_leaf(tree: dict, inputs: Mapping) -> dict:
    """Traverse the tree and return the leaf for the given inputs."""
    node = tree[0]
    while node["feature"] is not None:
        node = tree[_next_node(node, inputs)]
    return node


def prediction(trees: dict, inputs: Mapping) -> float:
    """Return the ensemble prediction by summing the matching leaf value from each tree."""
    return sum(find_leaf(tree, inputs)["leaf_value"] for tree in trees.values())


def expected_tree_value(
    tree: dict, inputs: Mapping, known_features: set, node_id: int = 0
) -> float:
    """Return the tree's expected value conditioned only on `known_features`."""
    node = tree[node_id]
    if node["feature"] is None:
        return node["leaf_value"]
    if node["feature"] in known_features:
        return expected_tree_value(
            tree, inputs, known_features, _next_node(node, inputs)
        )
    children = node["yes_node"], node["no_node"]
    return (
        sum(
            expected_tree_value(tree, inputs, known_features, child)
            * tree[child]["cover"]
            for child in children
        )
        / node["cover"]
    )


def shapley_values(trees: dict, inputs: Mapping) -> dict[str, float]:
    """Compute each feature's Shapley value by enumerating all feature coalitions in each tree."""
    values = dict.fromkeys(inputs, 0.0)
    for tree in trees.values():
        features = {node["feature"] for node in tree.values()} - {None}
        sizes = range(len(features) + 1)
        coalition_values = {
            frozenset(c): expected_tree_value(tree, inputs, set(c))
            for size in sizes
            for c in combinations(features, size)
        }
        for coalition, value in coalition_values.items():
            for feature in features - coalition:
                normalizer = len(features) * math.comb(
                    len(features) - 1, len(coalition)
                )
                values[feature] += (
                    coalition_values[coalition | {feature}] - value
                ) / normalizer
    return values


def decimal(field: str | None) -> float | None:
    """Parse a decimal string as a float, returning None if it is invalid or non-finite."""
    if field is None or not re.fullmatch(r" *[0-9.eE+-]+ *", field):
        return None
    try:
        return float(field) if math.isfinite(float(field)) else None
    except ValueError:
        return None


def validate_request(
    body: str | None, features: list[str]
) -> tuple[str, list[str], dict]:
    """Return a request's validation status, missing features and parsed feature values."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        request = json.loads(
            body, parse_constant=reject_constant, parse_int=str, parse_float=str
        )
    except (TypeError, ValueError):
        return "malformed", [], {}
    if not isinstance(request, dict) or not isinstance(request.get("features"), dict):
        return "malformed", [], {}

    feature_values = {
        name: (
            float(value)
            if isinstance(value, bool)
            else decimal(value) if isinstance(value, str) else None
        )
        for name, value in request["features"].items()
    }
    if None in feature_values.values():
        return "not_a_number", [], {}
    missing = [name for name in features if name not in feature_values]
    return "missing_features" if missing else "ok", missing, feature_values


def expected_response(body: str | None, features: list[str], trees: dict) -> dict:
    """Build the expected response to a prediction request."""
    status, _, feature_values = validate_request(body, features)
    if status == "ok":
        return {
            "status": "success",
            "prediction": prediction(trees, feature_values),
            "error": None,
        }
    return {"status": "error", "prediction": None, "error": status}


def parse_csv(content: str) -> tuple[list[str], list[list[str]]]:
    """Parse CSV content into a header and a list of records."""
    lines = [
        line
        for line in csv.reader(io.StringIO(content.removeprefix("\ufeff"), newline=""))
        if line
    ]
    return lines[0] if lines else [], lines[1:]


def parse_csv_records(
    files: list[dict], kind: str, schema: Mapping[str, str]
) -> Iterator[dict]:
    """Yield records cast to `schema` from files of the given kind that have all required columns."""
    for file in files:
        header, records = parse_csv(file["content"])
        if file["kind"] != kind or set(schema) - {"convert"} - set(header):
            continue
        for record_no, record in enumerate(records, 1):
            if len(record) > len(header):
                continue
            fields = dict(reversed(list(zip(header, record + [None] * len(header)))))
            values = {
                name: _cast_field(fields.get(name), data_type)
                for name, data_type in schema.items()
            }
            label_flag = (
                {"has_label": "convert" in header} if "convert" in schema else {}
            )
            yield {
                "file_id": file["file_id"],
                "record_no": record_no,
                **values,
                **label_flag,
            }


def _cast_field(field: str | None, data_type: str) -> str | float | int | None:
    if data_type == "string":
        return None if field in NULL_MARKERS else field
    number = decimal(field)
    return number if data_type == "double" else {0.0: 0, 1.0: 1}.get(number)
