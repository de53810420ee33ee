"""Test that KeyedTable keeps the latest row per key across upserts, replays and interrupted writes."""

import pytest

from worthcast.errors import MissingInputError
from worthcast.sources.keyed_table import KeyedTable


def create_key_value_df(spark, **values):
    pairs = ", ".join(f"('{key}', {value})" for key, value in values.items())
    return spark.sql(
        f"SELECT key, int(value) AS value FROM VALUES {pairs} AS pairs(key, value)"
    )


def test_upserts_replace_rows_and_reuse_directories(spark, tmp_path):
    expected = {}
    for step in range(7):
        table = KeyedTable(spark, str(tmp_path), ["key"], max_changes=3, buckets=2)
        table.upsert(create_key_value_df(spark, shared=step, **{f"k{step}": "NULL"}))
        expected |= {"shared": step, f"k{step}": None}
        assert sorted(
            KeyedTable(spark, str(tmp_path), ["key"]).read().collect()
        ) == sorted(expected.items())
    assert (
        max(len(list(bucket.iterdir())) for bucket in tmp_path.glob("rows/_bucket=*"))
        == 5
    )


def test_upsert_ignores_replayed_version(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    assert table.upsert(create_key_value_df(spark, a=1), version=4)
    assert not table.upsert(create_key_value_df(spark, a=2), version=4)
    assert (table.version(), table.read().collect()) == (4, [("a", 1)])


def test_read_ignores_uncommitted_upsert(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], buckets=1)
    table.upsert(create_key_value_df(spark, a=1, b=1))
    create_key_value_df(spark, a=99).write.parquet(f"{tmp_path}/rows/_bucket=0/_slot=2")
    (tmp_path / "manifest-1.json").write_text('{"commit": 1, "ver')
    assert sorted(table.read().collect()) == [("a", 1), ("b", 1)]

    table.upsert(create_key_value_df(spark, b=2))
    assert sorted(table.read().collect()) == [("a", 1), ("b", 2)]


def test_single_key_upsert_and_read_prune_other_buckets(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_changes=2)
    table.upsert(create_key_value_df(spark, **{f"k{i}": 0 for i in range(100)}))
    initial_files = set(tmp_path.glob("rows/*/*/*.parquet"))
    for step in range(3):
        table.upsert(create_key_value_df(spark, k7=step))

    changed_buckets = {
        file.parts[-3]
        for file in initial_files ^ set(tmp_path.glob("rows/*/*/*.parquet"))
    }
    assert len(initial_files) == 8 and len(changed_buckets) == 1
    assert {
        file.split("/")[-3]
        for file in table.read(near=create_key_value_df(spark, k7=0)).inputFiles()
    } == changed_buckets
    assert dict(table.read().collect()) == {f"k{i}": 0 for i in range(100)} | {"k7": 2}


def test_read_before_first_upsert_raises(spark, tmp_path):
    with pytest.raises(MissingInputError):
        KeyedTable(spark, str(tmp_path), ["key"]).read()
