"""Skew-safe time series operations that avoid processing all of a key's rows in one task.

A single id can cover a large part of the fleet, so windows are partitioned by key and time block.
Callers must pass at most one row per key and millisecond, which bounds the block size;
`with_trailing_aggregates_skew_safe` also accepts finer-grained timestamps.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    floor,
    greatest,
    lag,
    lit,
    pmod,
    sequence,
    struct,
    unix_micros,
    unix_seconds,
    when,
)

from roadpace.functions.times import HOUR, micros_between, period_index, period_start
from roadpace.operators.lookup import LookupTable

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


def with_previous(
    df: DataFrame, key: str, time_col: str, columns: Sequence[str], max_gap_seconds: int
) -> DataFrame:
    """Add a `previous` struct with the timestamp and `columns` of the key's preceding row.

    The struct is null if the gap exceeds `max_gap_seconds`. Rows near the end of an hour are
    replicated into the next hour so that the lag works across block boundaries. The result keeps
    the hour as `block` and stays partitioned by it, which `aggregate_runs` relies on.
    """
    own_block = period_index(time_col, HOUR)
    last_block = floor((unix_seconds(time_col) + max_gap_seconds) / HOUR)
    replicated_df = df.withColumn("block", explode(sequence(own_block, last_block)))
    block_window = Window.partitionBy(key, "block").orderBy(time_col)
    lagged_df = replicated_df.withColumn(
        "previous", lag(struct(time_col, *columns)).over(block_window)
    )
    is_within_gap = (
        micros_between(col("previous")[time_col], col(time_col))
        <= max_gap_seconds * 1_000_000
    )
    return lagged_df.filter(col("block") == own_block).withColumn(
        "previous", when(is_within_gap, col("previous"))
    )


def aggregate_runs(
    df: DataFrame,
    key: str,
    time_col: str,
    continues: Column,
    sums: Mapping[str, Column],
) -> DataFrame:
    """Aggregate each key's runs of consecutive rows into `start_time`, `end_time` and `sums`.

    `df` must come from `with_previous`; `continues` is true when a row extends the previous row's run.
    Runs are pre-aggregated within each block. Only a block's first and last partial run can cross a
    boundary, so at most two rows per hour are merged across the key's blocks.
    """
    block_window = Window.partitionBy(key, "block")
    run_start_time = when(~coalesce(continues, lit(False)), col(time_col))
    partial_runs_df = (
        df.withColumn(
            "start_time",
            F.max(run_start_time).over(
                block_window.orderBy(time_col).rowsBetween(*_CUMULATIVE_FRAME)
            ),
        )
        .groupBy(key, "block", "start_time")
        .agg(
            F.max(time_col).alias("end_time"),
            *[F.sum(expr).alias(name) for name, expr in sums.items()],
        )
    )
    is_interior_run = col("start_time").isNotNull() & (
        col("end_time") < F.max("end_time").over(block_window)
    )
    merge_window = (
        Window.partitionBy(key, "lane")
        .orderBy("end_time")
        .rowsBetween(*_CUMULATIVE_FRAME)
    )
    return (
        partial_runs_df.withColumn("lane", when(is_interior_run, col("block")))
        .withColumn("start_time", F.max("start_time").over(merge_window))
        .groupBy(key, "lane", "start_time")
        .agg(
            F.max("end_time").alias("end_time"),
            *[F.sum(name).alias(name) for name in sums],
        )
        .drop("lane")
    )


def with_trailing_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    window_seconds: int,
    *,
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column] | None = None,
    include_instant: bool = True,
) -> DataFrame:
    """Add per-key sums and maxima over the `window_seconds` leading up to each row's timestamp.

    A sliding frame would cost O(window size) per row. With blocks as long as the window, each
    window is a suffix of one block plus a prefix of the next, and both are cumulative
    aggregates (van Herk, 1992). The cost is two sorts, regardless of row density.
    """
    return _with_boundary_block_aggregates(
        df,
        keys,
        time_col,
        window_seconds,
        window_seconds,
        sums,
        maxima or {},
        include_instant,
    )


def with_trailing_aggregates_skew_safe(
    df: DataFrame,
    key: str,
    time_col: str,
    window_seconds: int,
    *,
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column],
    max_block_rows: int = 10_000,
) -> DataFrame:
    """Like `with_trailing_aggregates`, but handle hot keys whose blocks exceed `max_block_rows`.

    Hot keys use one-second blocks. Each window then consists of two partial boundary blocks plus the
    whole seconds between them, which are computed as a trailing window over per-second aggregates.
    """
    oversized_blocks_df = (
        df.groupBy(key, period_index(time_col, window_seconds))
        .count()
        .filter(col("count") > max_block_rows)
    )
    hot_keys = LookupTable.of(
        oversized_blocks_df.groupBy(key).agg(F.sum("count").alias("_dense")),
        [key],
        "_dense",
    )
    if not hot_keys.size.rows:
        return with_trailing_aggregates(
            df, [key], time_col, window_seconds, sums=sums, maxima=maxima
        )

    flagged_df = hot_keys.join(df, ["_dense"])
    cold_df = with_trailing_aggregates(
        flagged_df.filter("_dense IS NULL"),
        [key],
        time_col,
        window_seconds,
        sums=sums,
        maxima=maxima,
    )
    hot_df = flagged_df.filter("_dense IS NOT NULL").withColumn(
        "_second", period_start(time_col, 1)
    )
    per_second_df = hot_df.groupBy(key, "_second").agg(
        *[F.sum(expr).alias(name) for name, expr in sums.items()],
        *[F.max(expr).alias(name) for name, expr in maxima.items()],
    )
    per_second_aggs = {name: col(name) for name in sums}, {
        name: col(name) for name in maxima
    }
    interior_df = _with_boundary_block_aggregates(
        per_second_df,
        [key],
        "_second",
        window_seconds - 1,
        window_seconds - 1,
        *per_second_aggs,
        False,
    )
    joined_df = _with_boundary_block_aggregates(
        hot_df, [key], time_col, window_seconds, 1, sums, maxima, True
    ).join(
        interior_df.select(key, "_second", struct(*sums, *maxima).alias("_between")),
        [key, "_second"],
    )
    merged_cols = {name: col(name) + col("_between")[name] for name in sums}
    merged_cols |= {name: greatest(name, col("_between")[name]) for name in maxima}
    return (
        joined_df.withColumns(merged_cols)
        .drop("_second", "_between")
        .unionByName(cold_df)
        .drop("_dense")
    )


def _with_boundary_block_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    window_seconds: int,
    block_seconds: int,
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column],
    include_instant: bool,
) -> DataFrame:
    """Aggregate the parts of each row's window that fall in the window's first and last block.

    Each row is duplicated, and the copy is shifted forward by the window length into the block
    where the row expires from the window.
    """
    window_micros = window_seconds * 1_000_000
    epoch_micros = unix_micros(time_col)
    replicated_df = (
        df.withColumn("_offset", pmod(epoch_micros, lit(block_seconds * 1_000_000)))
        .withColumn("_carried", explode(array(lit(False), lit(True))))
        .withColumn(
            "_block",
            epoch_micros
            - col("_offset")
            + col("_carried").cast("long") * window_micros,
        )
    )
    block_window = Window.partitionBy(*keys, "_block")
    prefix_window = block_window.orderBy("_offset").rangeBetween(
        Window.unboundedPreceding, Window.currentRow if include_instant else -1
    )
    suffix_window = block_window.orderBy(desc("_offset")).rangeBetween(
        *_CUMULATIVE_FRAME
    )
    is_shifted = col("_carried")

    def aggregate_prefix_and_suffix(agg_func, expr: Column) -> tuple[Column, Column]:
        return (
            agg_func(when(~is_shifted, expr)).over(prefix_window),
            agg_func(when(is_shifted, expr)).over(suffix_window),
        )

    agg_cols = {
        name: sum(
            coalesce(partial_sum, lit(0))
            for partial_sum in aggregate_prefix_and_suffix(F.sum, expr)
        )
        for name, expr in sums.items()
    }
    agg_cols |= {
        name: greatest(*aggregate_prefix_and_suffix(F.max, expr))
        for name, expr in maxima.items()
    }
    return (
        replicated_df.withColumns(agg_cols)
        .filter(~is_shifted)
        .drop("_offset", "_carried", "_block")
    )
