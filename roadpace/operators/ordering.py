"""Ranks and running totals over groups that are too large for one task.

A window over a whole group would shuffle all of its rows to one task. Instead, each group is range-partitioned
into blocks: windows run within a block, and only one summary row per block is combined across blocks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    row_number,
    spark_partition_id,
)

from roadpace import workspace

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)


def with_range_blocks(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition by `order_by` into blocks of roughly equal size and add the partition ID as `block`.

    Range boundaries are sampled, so the result is checkpointed to give every reader the same blocks.
    """
    partitioned = df.repartitionByRange(*order_by)
    return workspace.checkpoint(partitioned.withColumn("block", spark_partition_id()))


def with_running_sum(
    blocks: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    weight: Column,
) -> DataFrame:
    """Add `before`, the sum of `weight` over the group's preceding rows, and `total`, its sum over the group."""
    group_window = Window.partitionBy(*group_cols)
    block_offsets = (
        blocks.groupBy(*group_cols, "block")
        .agg(F.sum(weight).alias("_weight"))
        .select(
            *group_cols,
            "block",
            F.sum("_weight")
            .over(group_window.orderBy("block").rowsBetween(*_PRECEDING_FRAME))
            .alias("_carried"),
            F.sum("_weight").over(group_window).alias("total"),
        )
    )
    block_window = (
        Window.partitionBy(*group_cols, "block")
        .orderBy(*order_by)
        .rowsBetween(*_PRECEDING_FRAME)
    )
    before = coalesce("_carried", lit(0)) + coalesce(
        F.sum(weight).over(block_window), lit(0)
    )
    return (
        blocks.join(block_offsets, [*group_cols, "block"])
        .withColumn("before", before)
        .drop("_carried")
    )


def with_running_max(
    blocks: DataFrame,
    group_cols: Sequence[str],
    order_by: str,
    maxima: Mapping[str, str],
) -> DataFrame:
    """Add running maxima over the group's preceding rows. `maxima` maps output names to source columns."""
    preceding_blocks = (
        Window.partitionBy(*group_cols).orderBy("block").rowsBetween(*_PRECEDING_FRAME)
    )
    preceding_maxima = (
        blocks.groupBy(*group_cols, "block")
        .agg(*[F.max(column).alias(name) for name, column in maxima.items()])
        .withColumns({name: F.max(name).over(preceding_blocks) for name in maxima})
    )
    block_window = (
        Window.partitionBy(*group_cols, "block")
        .orderBy(order_by)
        .rowsBetween(*_PRECEDING_FRAME)
    )
    return blocks.join(preceding_maxima, [*group_cols, "block"]).withColumns(
        {
            name: greatest(name, F.max(column).over(block_window))
            for name, column in maxima.items()
        }
    )


def with_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    rank_col: str,
) -> DataFrame:
    """Add a zero-based rank within each group. `order_by` must not produce ties."""
    ranked = with_running_sum(
        with_range_blocks(df, [*group_cols, *order_by]), group_cols, order_by, lit(1)
    )
    return ranked.select(*df.columns, col("before").alias(rank_col))


def with_value_positions(
    counts: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add cumulative counts for each distinct value in its group's sort order, for exact quantiles.

    `counts` must have a `count` column. Each value occupies positions `before` + 1 to `through`
    out of `total`.
    """
    blocks = with_range_blocks(counts, [*group_cols, value_col])
    cumulative = with_running_sum(blocks, group_cols, [value_col], col("count"))
    return cumulative.withColumn("through", col("before") + col("count")).drop("block")


def top_k_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group with their one-based `position`.

    Spark applies the limit in each task before the shuffle, so large groups do not cause skew.
    """
    position = row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= k)
