"""Row ranking for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from worthcast.operators.skew import lookup_join, get_max_group_rows
from worthcast.runtime import materialize

SortOrder = Sequence[Column | str]


def rank_small_table(
    df: DataFrame, order_by: SortOrder, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add `rank` to a table whose size is fixed by design, such as one row per column."""
    return df.withColumn(
        "rank", row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    )


def top(df: DataFrame, order_by: SortOrder, k: int) -> DataFrame:
    """Return the top `k` rows with `rank` as the first column. Each task emits only its local top `k`."""
    return rank_small_table(df.orderBy(*order_by).limit(k), order_by).select(
        "rank", *df.columns
    )


def rank_large_table(
    df: DataFrame,
    order_by: SortOrder,
    group_cols: Sequence[str] = (),
    rank_type: str = "int",
    most_rows: int | None = None,
) -> DataFrame:
    """Add `rank`, the 1-based row number within each group, to a table that grows with the data.

    A window would sort a whole group in one task. Above the size limit, rows are range-partitioned and
    sorted locally, then offset by their group's row count in preceding partitions. The initial row count
    is skipped if `most_rows`, an upper bound on the group size, is given and within the limit.
    """
    max_group_rows = get_max_group_rows(df.sparkSession)
    if most_rows is None or most_rows > max_group_rows:
        df = materialize(df)
        most_rows = df.count()
    if most_rows <= max_group_rows:
        return rank_small_table(df, order_by, group_cols).withColumn(
            "rank", col("rank").cast(rank_type)
        )

    sorted_df = materialize(
        df.repartitionByRange(*group_cols, *order_by)
        .sortWithinPartitions(*group_cols, *order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    counts_df = sorted_df.groupBy(*group_cols, "_range").agg(
        count("*").alias("_rows"), F.min("_place").alias("_first")
    )
    preceding_rows = F.sum("_rows").over(
        Window.partitionBy(*group_cols).orderBy("_range")
    ) - col("_rows")
    offsets_df = materialize(
        counts_df.select(
            *group_cols, "_range", (preceding_rows - col("_first") + 1).alias("_offset")
        )
    )
    joined_df = lookup_join(
        sorted_df, offsets_df, [*group_cols, "_range"], match_nulls=True
    )
    return joined_df.select(
        *df.columns, expr("_place + _offset").cast(rank_type).alias("rank")
    )


def add_exclusive_prefix_sum(
    df: DataFrame, group_col: str, order_col: str, weight_col: str
) -> DataFrame:
    """Add `below`, the sum of `weight_col` over preceding rows in the group. `order_col` must have no ties.

    Requires few groups, but each may be any size: rows are range-partitioned and only partition totals are combined.
    """
    partitioned_df = materialize(
        df.repartitionByRange(group_col, order_col).withColumn(
            "_range", spark_partition_id()
        )
    )
    totals_df = partitioned_df.groupBy(group_col, "_range").agg(
        F.sum(weight_col).alias("_total")
    )
    preceding_sum = F.sum("_total").over(
        Window.partitionBy(group_col).orderBy("_range")
    ) - col("_total")
    offsets_df = broadcast(
        totals_df.select(group_col, "_range", preceding_sum.alias("_earlier"))
    )
    local_sum = F.sum(weight_col).over(
        Window.partitionBy(group_col, "_range").orderBy(order_col)
    ) - col(weight_col)
    result_df = partitioned_df.join(offsets_df, [group_col, "_range"]).withColumn(
        "below", col("_earlier") + local_sum
    )
    return result_df.drop("_range", "_earlier")
