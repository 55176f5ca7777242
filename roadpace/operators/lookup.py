"""Skew-aware joins against lookup tables whose size depends on the data."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType, StructType

from roadpace import workspace
from roadpace.operators.readings import all_not_null

BROADCAST_LIMIT_SETTING = "spark.roadpace.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 256 * 2**20

# If a table is too large to broadcast, its hottest keys are still broadcast, up to 40 MB.
_MAX_HOT_KEYS = 10_000
_MAX_HOT_ROW_BYTES = 4_096

# Enough salt buckets to spread a key with a third of all rows to about 4% of the rows per task.
STREAMING_SALT_BUCKETS = 8


@dataclass(frozen=True)
class Size:
    """A table's row count, estimated broadcast size in bytes, and total weight."""

    rows: int = 0
    bytes: int = 0
    weight: int = 0

    def fits_one_task(self, spark: SparkSession) -> bool:
        """Return whether the table is small enough to broadcast or to sort in a single partition."""
        return self.bytes <= int(
            spark.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT))
        )


def measure_table_sizes(
    table: DataFrame, weight_col: str, group_col: Column
) -> dict[object, Size]:
    """Return the size of each group in `table`. Results are collected, so `group_col` must have low cardinality."""
    group_sizes = table.groupBy(group_col).agg(
        count("*"), F.sum(_estimate_row_bytes(table)), F.sum(weight_col)
    )
    return {group: Size(*size) for group, *size in group_sizes.collect()}


@dataclass(frozen=True)
class LookupTable:
    """A materialised table with one row per key. `weight` names the column holding each key's frequency."""

    table: DataFrame
    keys: Sequence[str]
    weight: str
    size: Size

    @classmethod
    def of(
        cls,
        table: DataFrame,
        keys: Sequence[str],
        weight_col: str,
        materialise: Callable[[DataFrame], DataFrame] = workspace.checkpoint,
    ) -> Self:
        """Materialise `table` and measure its size."""
        df = materialise(table)
        return cls(
            df,
            keys,
            weight_col,
            measure_table_sizes(df, weight_col, lit(True)).get(True, Size()),
        )

    def join(
        self, df: DataFrame, value_cols: Sequence[str], num_salts: int = 1
    ) -> DataFrame:
        """Left join the table's `value_cols` onto a batch or streaming DataFrame; unmatched rows get nulls.

        A small table is broadcast in full. For a larger one, only the hot keys are broadcast. Rows that
        match a hot key or have a null key are spread across partitions, and the rest are matched by a
        sort-merge join, so no task receives all of a hot key's rows or has to hold its partition in memory.

        The weights cannot predict skew in data that the table was not built from. For such data,
        `num_salts` replicates the shuffled table and spreads every key over that many tasks.
        """
        keys = list(self.keys)
        if self.size.fits_one_task(df.sparkSession):
            return df.join(
                broadcast(self.table.select(*keys, *value_cols)), keys, "left"
            )
        return self.join_shuffled(df, value_cols, num_salts)

    def join_shuffled(
        self,
        df: DataFrame,
        value_cols: Sequence[str],
        num_salts: int = 1,
        hot_above: int = 0,
    ) -> DataFrame:
        """Force the large-table strategy of `join`. Keys with a weight of `hot_above` or less are never broadcast."""
        keys = list(self.keys)
        hot_df = self.table.filter(
            (col(self.weight) > max(hot_above, self.size.weight / _MAX_HOT_KEYS))
            & (_estimate_row_bytes(self.table) <= _MAX_HOT_ROW_BYTES)
        ).select(*keys, struct(*value_cols).alias("_hot"))
        key_hash = xxhash64(*keys)
        partition_id = spark_partition_id()
        salted_keys = array(*[key_hash.bitwiseXOR(salt) for salt in range(num_salts)])
        salted_df = self.table.select(
            *keys,
            explode(salted_keys).alias("_lane"),
            struct(*value_cols).alias("_rest"),
        )
        is_resolved = col("_hot").isNotNull() | ~all_not_null(*keys)
        joined = (
            df.join(broadcast(hot_df), keys, "left")
            .withColumn(
                "_lane",
                when(is_resolved, partition_id).otherwise(
                    key_hash.bitwiseXOR(partition_id % num_salts)
                ),
            )
            .join(salted_df.hint("merge"), [*keys, "_lane"], "left")
        )
        matched = coalesce("_hot", "_rest")
        return joined.withColumns({name: matched[name] for name in value_cols}).drop(
            "_hot", "_lane", "_rest"
        )


def _estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate row size conservatively: a broadcast stores keys twice, and nested values take a few times their text size."""
    size_exprs = [f"{32 + 16 * len(table.columns)}L"]
    for field in table.schema:
        if isinstance(field.dataType, StringType | ArrayType | StructType):
            factor = 2 if isinstance(field.dataType, StringType) else 4
            size_exprs.append(
                f"{factor}L * coalesce(octet_length(string(`{field.name}`)), 0)"
            )
    return expr(" + ".join(size_exprs))
