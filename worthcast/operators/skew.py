"""Hot key detection and skew-resistant lookup joins.

Two session settings limit how much data a single task holds:

- `spark.worthcast.maxGroupRows`: the maximum rows per group. Larger groups are hot and get split.
- `spark.worthcast.maxBroadcastBytes`: the maximum measured size of a broadcast table.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc, expr

from worthcast.functions.sql import join_expressions, quoted, text

MAX_GROUP_ROWS = "spark.worthcast.maxGroupRows"
MAX_BROADCAST_BYTES = "spark.worthcast.maxBroadcastBytes"

# Only the most frequent keys are collected. Any other key has less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 2_000
# Expected number of sampled rows for a group at the size limit. The hot key threshold is half of this.
_EXPECTED_SAMPLES_AT_LIMIT = 200
_BYTES_PER_FIELD = 16


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows of one group that a task may hold."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "250000"))


def total_bytes_expr(table: DataFrame) -> str:
    """Build a SQL aggregate that measures the uncompressed size of a table of numeric and string columns."""
    string_sizes = [
        f"coalesce(octet_length({quoted(name)}), 0)"
        for name, dtype in table.dtypes
        if dtype == "string"
    ]
    return f"sum({' + '.join([f'{_BYTES_PER_FIELD * len(table.columns)}L', *string_sizes])})"


class SkewSplit(NamedTuple):
    """Rows split into ordinary and hot groups (None for an unused side), and the number of hot groups."""

    ordinary: DataFrame | None
    hot: DataFrame | None
    hot_groups: int


class _HotKeys(NamedTuple):
    """The number of hot keys and a SQL predicate that matches their rows and never evaluates to null."""

    count: int
    condition: str


def split_hot_groups(
    rows: DataFrame, keys: Sequence[str], most_rows: int | None = None
) -> SkewSplit:
    """Split rows into ordinary and hot groups by group size. Each group stays entirely on one side.

    Callers compute the same result on both sides, so the split only affects speed and memory use.
    If there are too many hot keys to collect, all rows are treated as hot. Passing `most_rows`, an
    upper bound on the group size, can skip the hot key detection scan.
    """
    if most_rows is not None and most_rows <= get_max_group_rows(rows.sparkSession):
        return SkewSplit(rows, None, 0)
    if most_rows is not None and not keys:
        return SkewSplit(None, rows, 1)
    hot_keys = _detect_hot_keys(rows, keys)
    if not hot_keys.count:
        return SkewSplit(rows, None, 0)
    if not keys or hot_keys.count == MAX_HOT_KEYS:
        return SkewSplit(None, rows, hot_keys.count)
    return SkewSplit(
        rows.filter(f"NOT {hot_keys.condition}"),
        rows.filter(hot_keys.condition),
        hot_keys.count,
    )


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
    table_bytes: int | None = None,
) -> DataFrame:
    """Join `rows` to a lookup `table` that has one row per join key, adding its non-key columns.

    The table is measured, unless `table_bytes` is given, and broadcast if it is small enough. Otherwise
    its hot key entries usually still fit, e.g. a few hundred common categories alongside a long tail
    of free text. In that case those entries are broadcast and only the remaining rows are shuffled.
    """
    if can_broadcast(table, table_bytes):
        if how == "inner" and len(keys) > 1:
            # Prefilter unmatched rows by key hash, which is several times cheaper to probe than a composite key.
            key_hashes_df = table.selectExpr(f"{_key_hash_expr(keys)} AS _wanted")
            rows = rows.join(
                broadcast(key_hashes_df),
                expr(f"{_key_hash_expr(keys)} = _wanted"),
                "left_semi",
            )
        return _join(rows, broadcast(table), keys, how, match_nulls)

    hot_keys = _detect_hot_keys(rows, keys)
    is_hot = hot_keys.condition
    if not hot_keys.count or not can_broadcast(table.filter(is_hot)):
        return _salted_join(rows, table, keys, how, match_nulls, hot_keys)
    hot_joined_df = _join(
        rows.filter(is_hot), broadcast(table.filter(is_hot)), keys, how, match_nulls
    )
    return hot_joined_df.union(
        _join(rows.filter(f"NOT {is_hot}"), table, keys, how, match_nulls)
    )


def salted_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table too large to be worth a broadcast size check, salting hot keys across tasks."""
    return _salted_join(rows, table, keys, how, False, _detect_hot_keys(rows, keys))


def can_broadcast(table: DataFrame, size: int | None = None) -> bool:
    """Return whether a table is small enough to broadcast. It is measured unless its `size` in bytes is given."""
    size = (
        table.selectExpr(total_bytes_expr(table)).first()[0] if size is None else size
    )
    return (size or 0) <= int(
        table.sparkSession.conf.get(MAX_BROADCAST_BYTES, str(32 << 20))
    )


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    match_nulls: bool,
    hot_keys: _HotKeys,
) -> DataFrame:
    if not hot_keys.count:
        return _join(rows, table, keys, how, match_nulls)
    spark = rows.sparkSession
    num_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    num_salts_expr = f"if({hot_keys.condition}, {num_tasks}, 1)"
    # Salting by input partition also separates identical rows, and gives the same salt on a retry.
    rows = rows.withColumn("_salt", expr(f"spark_partition_id() % {num_salts_expr}"))
    table = table.withColumn(
        "_salt", expr(f"explode(sequence(0, {num_salts_expr} - 1))")
    )
    return _join(rows, table, [*keys, "_salt"], how, match_nulls).drop("_salt")


def _join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str, match_nulls: bool
) -> DataFrame:
    equality_op = "<=>" if match_nulls else "="
    join_condition = " AND ".join(
        f"l.{quoted(key)} {equality_op} r.{quoted(key)}" for key in keys
    )
    lookup_cols = (f"r.{quoted(name)}" for name in table.columns if name not in keys)
    return (
        rows.alias("l")
        .join(table.alias("r"), expr(join_condition), how)
        .selectExpr("l.*", *lookup_cols)
    )


def _key_hash_expr(keys: Sequence[str]) -> str:
    return f"xxhash64({join_expressions(['0', *map(quoted, keys)])})"


def _detect_hot_keys(rows: DataFrame, keys: Sequence[str]) -> _HotKeys:
    """Detect keys that may exceed the group size limit, sampling to avoid shuffling every key.

    A single string key column is matched by value to allow Parquet predicate pushdown; other keys by hash.
    """
    match_by_value = [dtype for _, dtype in rows.select(*map(quoted, keys)).dtypes] == [
        "string"
    ]
    key_expr, to_literal = (
        (quoted(keys[0]), text)
        if match_by_value
        else (_key_hash_expr(keys), "{}L".format)
    )
    max_group_rows = get_max_group_rows(rows.sparkSession)
    fraction = min(1.0, _EXPECTED_SAMPLES_AT_LIMIT / max_group_rows)
    top_keys = (
        rows.selectExpr(f"{key_expr} AS key")
        .sample(fraction=fraction, seed=0)
        .groupBy("key")
        .count()
        .filter(f"count > {max_group_rows * fraction / 2}")
        .orderBy(desc("count"))
        .take(MAX_HOT_KEYS)
    )
    literals = [to_literal(row.key) for row in top_keys if row.key is not None]
    predicate = (
        f"{key_expr} IS NOT NULL AND {key_expr} IN ({join_expressions(literals)})"
        if literals
        else "false"
    )
    return _HotKeys(
        len(top_keys),
        (
            f"({predicate} OR {key_expr} IS NULL)"
            if len(literals) < len(top_keys)
            else f"({predicate})"
        ),
    )
