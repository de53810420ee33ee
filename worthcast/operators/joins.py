"""Joins between accounts and their quotes. Join key matching is exact and case-sensitive."""

from pyspark.sql import DataFrame

from worthcast.domain import KEY
from worthcast.operators.columns import nullify_non_finite
from worthcast.operators.skew import salted_join


def join_rollups(accounts: DataFrame, *rollups: DataFrame) -> DataFrame:
    """Left join per-account rollups to accounts. Accounts without quotes get nulls, even for counts.

    Uses sort-merge joins: every input has one row per key, so there is no skew, and grows with the
    dataset, so none is broadcast. All joins reuse the existing partitioning of the rollups.
    """
    for rollup in rollups:
        accounts = accounts.join(rollup.hint("merge"), KEY, "left")
    return accounts


def join_accounts(
    quotes: DataFrame, accounts: DataFrame, how: str = "left"
) -> DataFrame:
    """Enrich quotes with account attributes, using a salted join to handle accounts with many quotes."""
    return nullify_non_finite(salted_join(quotes, accounts, [KEY], how))
