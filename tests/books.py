"""Helpers that write synthetic input datasets for the tests."""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import TABLES

_FIXED_TABLES = ("model_trees", "model_features", "state_regions")


def write_table_like(
    path: Path, reference_dir: str, table_name: str, rows: list[dict]
) -> None:
    """Write rows to Parquet using the schema of `table_name` in `reference_dir`."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows, pq.read_schema(f"{reference_dir}/{table_name}.parquet")
        ),
        path,
    )


def write_input_tables(
    output_dir: Path, reference_dir: str, **tables: list[dict]
) -> str:
    """Write all input tables. If omitted, model and region tables come from `reference_dir` and the rest are empty."""
    for table_name in TABLES:
        default_rows = (
            pq.read_table(f"{reference_dir}/{table_name}.parquet").to_pylist()[::-1]
            if table_name in _FIXED_TABLES
            else []
        )
        write_table_like(
            output_dir / f"{table_name}.parquet",
            reference_dir,
            table_name,
            tables.get(table_name, default_rows),
        )
    return str(output_dir)


def write_edge_case_tables(output_dir: Path, reference_dir: str) -> str:
    """Write accounts and quotes with frequent edge-case values in every column."""
    rng = random.Random(7)
    tables = {}
    for dataset, num_accounts in (("train", 240), ("test", 90)):
        accounts = [
            _random_account(rng, f"{dataset}-{i:03}", dataset)
            for i in range(num_accounts)
        ]
        tables[f"accounts_{dataset}"] = accounts
        tables[f"quotes_{dataset}"] = _random_quotes(
            rng, [account["account_uuid"] for account in accounts]
        )
    return write_input_tables(output_dir, reference_dir, **tables)


def _random_number(rng: random.Random, typical_value: float) -> float | None:
    edge_values = [None, None, math.nan, math.inf, -math.inf, 0.0, -1.0, -2.5]
    return typical_value if rng.random() < 0.75 else rng.choice(edge_values)


def _random_account(rng: random.Random, account_id: str, dataset: str) -> dict:
    subindustries = [
        "Café",
        "Cafe\u0301",
        'a, "b"\\',
        "two\r\nlines",
        " padded ",
        "",
        "NA",
        "\U0001f600",
        "Ａ",
        None,
    ]
    structure = rng.choice(["LLC", "LLC", "Individual", "Trust", "Not sure yet", None])
    return {
        "account_uuid": account_id,
        "state": rng.choice(
            ["CA", "CA", "CA", "California", "Florida", "TX", "OH", "PR", "ny", None]
        ),
        "industry": rng.choice(
            [
                "Trades",
                "Trades",
                "Trades",
                "trades",
                "Food, Drink",
                "Unknown",
                dataset,
                None,
            ]
        ),
        "subindustry": rng.choice(
            [*subindustries, f"only {account_id} " + "x" * rng.randrange(3_000)]
        ),
        "year_established": _random_number(rng, float(rng.randint(2015, 2028))),
        "annual_revenue": _random_number(
            rng, float(rng.choice([50_000, round(rng.lognormvariate(11, 2))]))
        ),
        "total_payroll": _random_number(rng, float(round(rng.lognormvariate(10, 1)))),
        "business_structure": structure,
        "num_employees": (
            None
            if structure == "Trust"
            else _random_number(rng, rng.choice([0.0, 1.0, 2.0, 2.5, 40.0]))
        ),
    }


def _random_quotes(rng: random.Random, account_ids: list[str]) -> list[dict]:
    join_keys = [
        *account_ids[10:],
        *[account_ids[10]] * (len(account_ids) // 2),
        None,
        None,
        "nobody",
        account_ids[11].upper(),
    ]
    quotes = [
        {
            "account_uuid": rng.choice(join_keys),
            "product": rng.choice(
                ["liability", "liability", "injury", "cyber", "", None]
            ),
            "premium": _random_number(
                rng, rng.choice([500.0, round(rng.lognormvariate(7, 1), 2)])
            ),
            "carrier_id": rng.choice(["001", "01", "1", "214", account_ids[0], None]),
            "convert": rng.choice([1, 1, 0, 0, None]),
        }
        for _ in range(4 * len(account_ids))
    ]
    return quotes + quotes[:25]
