"""Tests for hot key detection, skew handling and broadcast size limits."""

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import desc, row_number, spark_partition_id

from tests.support import assert_same_rows, get_physical_plan, settings
from worthcast.errors import TooLargeError
from worthcast.operators import rollups, skew
from worthcast.operators.ranking import rank_large_table
from worthcast.operators.rollups import roll_up_quotes
from worthcast.runtime import collect_bounded, materialize


@pytest.fixture
def facts(spark):
    """Skewed fact table: a third of the rows are duplicates with key 0, and another third have a null key."""
    return spark.range(0, 2_400, 1, 8).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


@pytest.fixture
def names(spark):
    return spark.range(2_000).selectExpr(
        "nullif(id, 5) AS key", "concat('name ', id) AS name"
    )


def test_detects_hot_key_from_sample(spark):
    df = spark.range(900_000).selectExpr("if(id % 3 = 0, -1, id) AS key")
    regular_df, hot_df, num_hot_groups = skew.split_hot_groups(df, ["key"])
    assert (regular_df.count(), hot_df.count(), num_hot_groups) == (600_000, 300_000, 1)


def test_skips_split_without_hot_keys(spark):
    df = spark.range(900_000)
    assert skew.split_hot_groups(df, ["id"]) == (df, None, 0)


def test_treats_all_rows_as_hot_above_max_hot_keys(facts, cramped, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 1)
    assert skew.split_hot_groups(facts, ["key"]) == (None, facts, 1)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_matches_plain_join(facts, names, limits, how):
    assert_same_rows(
        skew.lookup_join(facts, names, ["key"], how), facts.join(names, "key", how)
    )


def test_lookup_join_can_match_null_keys(facts, names, limits):
    joined = skew.lookup_join(facts, names, ["key"], match_nulls=True)
    assert joined.filter("key IS NULL").groupBy("name").count().collect() == [
        ("name 5", 800)
    ]


def test_broadcasts_small_lookup_table(spark, facts, names):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert "BroadcastHashJoin" in get_physical_plan(
            skew.lookup_join(facts, names, ["key"])
        )


def test_broadcasts_only_hot_keys_of_larger_lookup_table(spark, facts, names, cramped):
    with settings(spark, {skew.MAX_BROADCAST_BYTES: 100}):
        joined = skew.lookup_join(facts, names, ["key"])
    assert (
        get_physical_plan(joined).count("BroadcastHashJoin"),
        get_physical_plan(joined).count("SortMergeJoin"),
    ) == (1, 1)
    assert_same_rows(joined, facts.join(names, "key", "left"))


def test_shuffles_large_lookup_table_and_spreads_hot_keys_across_partitions(
    spark, facts, names, cramped
):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        joined = skew.lookup_join(facts, names, ["key"])
        assert "Broadcast" not in get_physical_plan(joined)
        partition_counts = (
            joined.withColumn("task", spark_partition_id())
            .groupBy("task")
            .count()
            .collect()
        )
    assert max(row["count"] for row in partition_counts) < 2_400 / 3


def test_ranks_match_window_row_number(spark, limits):
    df = spark.range(500).selectExpr(
        "id", "nullif(id % 7 div 5 + id % 2, 1) AS team", "hash(id) % 20 AS score"
    )
    order_by = [desc("score"), "id"]
    expected = df.withColumn(
        "rank", row_number().over(Window.partitionBy("team").orderBy(*order_by))
    )
    assert_same_rows(rank_large_table(df, order_by, ["team"]), expected)


def test_collect_bounded_raises_above_row_limit(spark):
    assert collect_bounded(spark.range(10), 10, "list").num_rows == 10
    with pytest.raises(TooLargeError):
        collect_bounded(spark.range(11), 10, "list")


def test_rollup_scans_hot_account_quotes_once_with_predicate_pushdown(
    spark, sample_dir, monkeypatch
):
    quotes = spark.read.parquet(f"{sample_dir}/quotes_train.parquet")
    plans = []
    expected = roll_up_quotes(quotes).collect()
    monkeypatch.setattr(
        rollups,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or materialize(df),
    )
    with settings(
        spark, {skew.MAX_GROUP_ROWS: 100, "spark.sql.maxMetadataStringLength": 10_000}
    ):
        rollup = roll_up_quotes(quotes)
        assert [
            plan.count("FileScan") for plan in (*plans, get_physical_plan(rollup))
        ] == [1, 1]
        assert "In(account_uuid" in plans[0] or "EqualTo(account_uuid" in plans[0]
        assert sorted(rollup.collect()) == sorted(expected)
