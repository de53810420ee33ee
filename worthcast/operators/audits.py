"""Data quality checks on the raw tables, and audits of how cleaning and joins affect them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from worthcast.domain import (
    ACCOUNT_CATEGORICAL_COLUMNS,
    ACCOUNT_NUMERIC_COLUMNS,
    KEY,
    STATE_ALIASES,
)
from worthcast.functions.sql import join_expressions, named, quoted, text
from worthcast.operators.cleaning import (
    PEER_COLUMNS,
    PRODUCTION_POLICY,
    CleaningPolicy,
    compute_column_modes,
    impute_constant,
    standardize_accounts,
)
from worthcast.operators.columns import (
    derive_columns,
    melt,
    nullify_non_finite,
    union_with_tag,
    union_all,
)


def filter_established_after(accounts: DataFrame, year: int) -> DataFrame:
    """Return accounts whose `year_established` is later than `year`."""
    return _filter_finite_matches(accounts, f"year_established > {int(year)}")


def filter_negative_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows with a negative value in any of `columns`."""
    return _filter_finite_matches(
        df, " OR ".join(f"{quoted(name)} < 0" for name in columns)
    )


def _filter_finite_matches(df: DataFrame, condition: str) -> DataFrame:
    """Filter the raw values to allow predicate pushdown, then filter again with NaN and infinities set to null."""
    return nullify_non_finite(df.filter(condition)).filter(condition)


def audit_join_integrity(accounts: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return one row counting the quotes and accounts that a join would drop, leave null or double-count."""
    quote_counts = (
        nullify_non_finite(quotes)
        .groupBy(*map(quoted, quotes.columns))
        .agg(*named({"_copies": "count(*)"}))
    )
    combined = union_all(
        [
            quote_counts.select(KEY, "premium", "_copies"),
            accounts.selectExpr(KEY, "1 AS listed"),
        ]
    )
    per_key_exprs = {
        "listed": "count(listed)",
        "offers": "coalesce(sum(_copies), 0)",
        "repeats": "sum(_copies - 1)",
        "unpriced": "sum(_copies) FILTER (WHERE premium IS NULL OR premium <= 0)",
    }
    is_orphan = f"listed = 0 AND {KEY} IS NOT NULL"
    metric_exprs = {
        "accounts": "listed",
        "quotes": "offers",
        "null_key_quotes": f"if({KEY} IS NULL, offers, 0)",
        "orphan_quotes": f"if({is_orphan}, offers, 0)",
        "orphan_keys": f"int({is_orphan})",
        "unquoted_accounts": "if(offers = 0, listed, 0)",
        "repeated_quotes": "repeats",
        "unpriced_quotes": "unpriced",
    }
    key_counts = combined.groupBy(KEY).agg(*named(per_key_exprs))
    return key_counts.agg(
        *named(
            {name: f"coalesce(sum({expr}), 0)" for name, expr in metric_exprs.items()}
        )
    )


def count_imputation_sources(
    accounts: DataFrame, policy: CleaningPolicy = PRODUCTION_POLICY
) -> DataFrame:
    """Count the `cells` of each cleaned column by imputation `source`.

    Non-null counts are enough to tell whether a median exists, so no medians are computed.
    """
    modes = compute_column_modes(standardize_accounts(accounts), policy.by_mode)
    strategies = dict.fromkeys(modes, "mode") | dict.fromkeys(
        policy.by_constant, "constant"
    )
    flags = {
        f"_missing_{name}": f"{name} IS NULL" for name in ACCOUNT_CATEGORICAL_COLUMNS
    }
    flags["_alias"] = f"state IN ({join_expressions(map(text, STATE_ALIASES))})"
    flagged = impute_constant(
        standardize_accounts(derive_columns(accounts, flags)),
        {**modes, **policy.by_constant},
    )

    count_exprs = {
        "size": "count(*)",
        **{name: f"count({name})" for name in ACCOUNT_NUMERIC_COLUMNS},
    }
    peer_counts = flagged.groupBy(*PEER_COLUMNS).agg(
        *named(count_exprs | {flag: f"count_if({flag})" for flag in flags})
    )

    source_exprs = {("state", "alias"): "sum(_alias)"}
    for name in ACCOUNT_CATEGORICAL_COLUMNS:
        source_exprs[name, "given"] = (
            f"sum(size - _missing_{name} - {'_alias' if name == 'state' else 0})"
        )
        source_exprs[name, strategies.get(name, "unfilled")] = f"sum(_missing_{name})"
    for name in ACCOUNT_NUMERIC_COLUMNS:
        without_peer_median = f"sum(if({name} = 0, size, 0))"
        source_exprs[name, "given"] = f"sum({name})"
        source_exprs[name, "group_median"] = f"sum(if({name} > 0, size - {name}, 0))"
        source_exprs[name, "global_median"] = (
            f"if(sum({name}) > 0, {without_peer_median}, 0)"
        )
        source_exprs[name, "unfilled"] = (
            f"if(sum({name}) = 0, {without_peer_median}, 0)"
        )
    structs = join_expressions(
        f"struct({text(name)} AS column_name, {text(source)} AS source, {expr} AS cells)"
        for (name, source), expr in source_exprs.items()
    )
    return (
        peer_counts.agg(*named({"entries": f"array({structs})"}))
        .selectExpr("inline(entries)")
        .filter("cells > 0")
    )


def diff_table_versions(
    versions: Mapping[str, DataFrame], tolerance: float = 1e-6
) -> DataFrame:
    """Compare two named versions of a table, returning one row with both values per differing account and column."""
    (left_name, left), (right_name, right) = versions.items()

    def build_stack_row(name: str, dtype: str) -> str:
        left_col = f"a.{quoted(name)}"
        right_col = f"b.{quoted(name)}"
        if dtype == "string":
            return f"{text(name)}, {left_col}, {right_col}, double(NULL), double(NULL), NOT ({left_col} <=> {right_col})"
        differs = f"coalesce(abs({left_col} - {right_col}) > {tolerance}, NOT ({left_col} <=> {right_col}))"
        return f"{text(name)}, string(NULL), string(NULL), double({left_col}), double({right_col}), {differs}"

    stack_rows = [
        build_stack_row(name, dtype) for name, dtype in left.dtypes if name != KEY
    ]
    value_columns = join_expressions(
        f"{version}_{kind}"
        for kind in ("text", "number")
        for version in (left_name, right_name)
    )
    stack_expr = f"stack({len(stack_rows)}, {join_expressions(stack_rows)}) AS (column_name, {value_columns}, differs)"
    return (
        left.alias("a")
        .join(right.alias("b"), KEY)
        .selectExpr(KEY, stack_expr)
        .filter("differs")
        .drop("differs")
    )


def find_unseen_categories(
    reference: DataFrame, batch: DataFrame, columns: Sequence[str], batch_size: int
) -> DataFrame:
    """Return non-null categories in `batch` but not in `reference`, with their `accounts` and `share` of the batch."""
    combined = union_with_tag(
        {"known": reference.select(*columns), "batch": batch.select(*columns)}, "side"
    )
    categories = melt(combined, columns, ["side"], "category").filter(
        "category IS NOT NULL"
    )
    agg_exprs = {"accounts": "count(*)", "seen": "bool_or(side = 'known')"}
    unseen = (
        categories.groupBy("column_name", "category")
        .agg(*named(agg_exprs))
        .filter("NOT seen")
    )
    return unseen.selectExpr(
        "column_name",
        "category",
        "accounts",
        f"try_divide(accounts, {batch_size}) AS share",
    )
