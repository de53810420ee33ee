"""Account cleaning and missing value imputation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import create_map, expr, lit, try_element_at

from worthcast.domain import (
    ACCOUNT_NUMERIC_COLUMNS,
    SOLE_TRADER,
    STATE_ALIASES,
    UNKNOWN_INDUSTRY,
    UNKNOWN_STRUCTURE,
)
from worthcast.functions.sql import quoted, text
from worthcast.operators.columns import (
    derive_columns,
    melt,
    nullify_non_finite,
    get_existing_columns,
)
from worthcast.operators.quantiles import compute_column_medians, medians
from worthcast.operators.skew import can_broadcast, lookup_join, total_bytes_expr
from worthcast.runtime import run_in_parallel, materialize

# Grouping columns that define the peer groups used for median imputation.
PEER_COLUMNS = ("state", "business_structure", "industry")


@dataclass(frozen=True)
class CleaningPolicy:
    """How categorical columns are imputed, and whether the region is derived from the imputed state."""

    by_mode: tuple[str, ...]
    by_constant: Mapping[str, str]
    region_from_filled_state: bool


_UNKNOWN_INDUSTRY_FILLS = {
    "industry": UNKNOWN_INDUSTRY,
    "subindustry": UNKNOWN_INDUSTRY,
}

PRODUCTION_POLICY = CleaningPolicy(
    ("state", "business_structure"),
    _UNKNOWN_INDUSTRY_FILLS,
    region_from_filled_state=False,
)
RESEARCH_POLICY = CleaningPolicy(
    ("state",),
    {**_UNKNOWN_INDUSTRY_FILLS, "business_structure": UNKNOWN_STRUCTURE},
    region_from_filled_state=True,
)


@dataclass(frozen=True)
class FillValues:
    """Imputation statistics fitted on one dataset that can be applied to any accounts."""

    modes: Mapping[str, str]
    peer_medians: DataFrame | None
    overall_medians: Mapping[str, float | None]
    peer_bytes: int | None = None


def normalize_aliases(
    df: DataFrame, column: str, aliases: Mapping[str, str]
) -> DataFrame:
    """Replace values that exactly match an alias, leaving all others unchanged."""
    return df.replace(dict(aliases), subset=[column]) if column in df.columns else df


def map_category(
    df: DataFrame, column: str, mapping: Mapping[str, str], output_column: str
) -> DataFrame:
    """Add `output_column` by looking up `column` in `mapping`. Null and unmapped values yield null."""
    if column not in df.columns:
        return df
    lookup_map = create_map(*map(lit, chain.from_iterable(mapping.items()))).cast(
        "map<string, string>"
    )
    return df.withColumn(output_column, try_element_at(lookup_map, column))


def compute_column_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return the non-null mode of each string column that has one, breaking ties by smallest value."""
    return _compute_modes_and_row_count(df, columns)[0]


def _compute_modes_and_row_count(
    df: DataFrame, columns: Sequence[str]
) -> tuple[dict[str, str], int | None]:
    """Compute modes and the row count from the same value counts. The row count is None if `columns` is empty."""
    if not columns:
        return {}, None
    mode_expr = expr(
        "min_by(value, struct(-count, value)) FILTER (WHERE value IS NOT NULL)"
    )
    counts = melt(df, columns).groupBy("column_name", "value").count()
    mode_rows = counts.groupBy("column_name").agg(mode_expr, F.sum("count")).collect()
    return {name: value for name, value, _ in mode_rows if value is not None}, max(
        (count for *_, count in mode_rows), default=0
    )


def impute_constant(
    df: DataFrame, values: Mapping[str, str | float | None]
) -> DataFrame:
    """Fill nulls with a constant per column, skipping missing columns and null fill values."""
    fill_values = {
        name: values[name]
        for name in get_existing_columns(df, values)
        if values[name] is not None
    }
    return df.fillna(fill_values) if fill_values else df


def impute_from_groups(
    df: DataFrame,
    group_values: DataFrame,
    join_keys: Sequence[str],
    table_bytes: int | None = None,
) -> DataFrame:
    """Fill nulls from the same-named columns of `group_values`, joined on `join_keys`."""
    fill_columns = {
        name: f"_spare_{name}" for name in group_values.columns if name not in join_keys
    }
    joined = lookup_join(
        df,
        group_values.withColumnsRenamed(fill_columns),
        join_keys,
        match_nulls=True,
        table_bytes=table_bytes,
    )
    fill_exprs = {
        name: f"coalesce({quoted(name)}, {quoted(fill_columns[name])})"
        for name in get_existing_columns(df, fill_columns)
    }
    return derive_columns(joined, fill_exprs).drop(*fill_columns.values())


def compute_imputation_medians(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, float | None]:
    """Return the exact median of each column that contains nulls."""
    row_count, *non_null_counts = df.selectExpr(
        "count(*)", *(f"count({quoted(name)})" for name in columns)
    ).first()
    return compute_column_medians(
        df,
        [name for name, count in zip(columns, non_null_counts) if count < row_count],
        most_rows=row_count,
    )


def standardize_accounts(accounts: DataFrame) -> DataFrame:
    """Apply the stateless cleaning steps: set non-finite numbers to null and map state aliases to codes."""
    return normalize_aliases(nullify_non_finite(accounts), "state", STATE_ALIASES)


def fit_fill_values(
    accounts: DataFrame,
    policy: CleaningPolicy = PRODUCTION_POLICY,
    accuracy: int | None = None,
) -> FillValues:
    """Fit modes and medians on raw accounts. Medians are approximate if `accuracy` is set."""
    accounts = standardize_accounts(accounts)
    modes, row_count = _compute_modes_and_row_count(
        accounts, get_existing_columns(accounts, policy.by_mode)
    )
    peer_columns = get_existing_columns(accounts, PEER_COLUMNS)
    numeric_columns = get_existing_columns(accounts, ACCOUNT_NUMERIC_COLUMNS)
    if not peer_columns or not numeric_columns:
        return FillValues(modes, None, {})

    imputed = impute_constant(accounts, {**modes, **policy.by_constant}).select(
        *peer_columns, *numeric_columns
    )
    peer_medians, (size_bytes, *overall_medians) = run_in_parallel(
        accounts.sparkSession,
        lambda: materialize(
            medians(
                imputed,
                peer_columns,
                numeric_columns,
                accuracy=accuracy,
                most_rows=row_count,
            )
        ),
        lambda: medians(
            imputed,
            [],
            numeric_columns,
            {"_bytes": total_bytes_expr(imputed)},
            accuracy,
            row_count,
        ).first(),
    )
    # The accounts' size is an upper bound for the medians table. If too large to broadcast, measure it at join time.
    peer_bytes = size_bytes if can_broadcast(imputed, size_bytes or 0) else None
    return FillValues(
        modes, peer_medians, dict(zip(numeric_columns, overall_medians)), peer_bytes
    )


def clean_accounts(
    accounts: DataFrame,
    regions: Mapping[str, str],
    policy: CleaningPolicy = PRODUCTION_POLICY,
    fills: FillValues | None = None,
) -> DataFrame:
    """Standardize accounts, add `region` and impute missing values.

    Numeric columns are imputed with the peer group median, falling back to the overall median. Fill
    values are fitted on `accounts` unless `fills` is provided. Steps whose column is missing are
    skipped, and extra columns are preserved.
    """
    fills = fills or fit_fill_values(accounts, policy)
    categorical_fills = {**fills.modes, **policy.by_constant}
    accounts = standardize_accounts(accounts)
    if policy.region_from_filled_state:
        accounts = map_category(
            impute_constant(accounts, categorical_fills), "state", regions, "region"
        )
    else:
        accounts = impute_constant(
            map_category(accounts, "state", regions, "region"), categorical_fills
        )

    if fills.peer_medians is not None:
        peer_columns = get_existing_columns(fills.peer_medians, PEER_COLUMNS)
        accounts = impute_from_groups(
            accounts, fills.peer_medians, peer_columns, fills.peer_bytes
        )
    return impute_constant(accounts, fills.overall_medians)


def impute_headcount(accounts: DataFrame) -> DataFrame:
    """Impute `num_employees` by business structure and record the applied rule in `source`.

    A null structure yields 0. Otherwise use the structure's median, falling back to 0 for sole traders
    and finally to the overall median, which includes the values imputed by the earlier rules.
    """
    accounts = nullify_non_finite(accounts)
    structure_medians = medians(
        accounts.filter("business_structure IS NOT NULL"),
        ["business_structure"],
        ["num_employees"],
    )
    structure_medians = materialize(
        structure_medians.withColumnRenamed("num_employees", "_typical")
    )

    source_expr = f"""CASE
        WHEN num_employees IS NOT NULL THEN 'given'
        WHEN business_structure IS NULL THEN 'no_structure'
        WHEN _typical IS NOT NULL THEN 'structure_median'
        WHEN business_structure = {text(SOLE_TRADER)} THEN 'individual'
        ELSE 'global_median' END"""
    headcount_expr = "coalesce(num_employees, _typical, CASE WHEN source <> 'global_median' THEN 0 END)"
    with_source = derive_columns(
        lookup_join(accounts, structure_medians, ["business_structure"]),
        {"source": source_expr},
    )
    imputed = derive_columns(with_source, {"num_employees": headcount_expr}).drop(
        "_typical"
    )
    return impute_constant(
        imputed, compute_imputation_medians(imputed, ["num_employees"])
    )
