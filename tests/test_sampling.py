"""Test binning, stratified splitting and fold assignment."""

import math

import pytest

from tests.support import index_by_key, run_sql
from worthcast.plans import features, features_sql


def create_accounts_df(spark, num_rows):
    return spark.range(num_rows).selectExpr(
        "format_string('key %05d', id) AS account_uuid", "int(sqrt(id % 50)) AS bin"
    )


def held_out(split) -> set:
    return {
        key for key, row in index_by_key(split).items() if row["split"] == "validation"
    }


def test_stratified_split_bins_by_decile_and_holds_out_20_percent(spark, awkward_dir):
    split = features.stratified_split(spark, awkward_dir).toArrow()
    deciles = index_by_key(run_sql(awkward_dir, features_sql.LABEL_DECILES))
    assert {key: row["bin"] for key, row in index_by_key(split).items()} == {
        key: row["bin"] for key, row in deciles.items()
    }
    assert len(held_out(split)) == math.ceil(len(deciles) / 5)
