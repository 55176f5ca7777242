"""Detect traffic jams as connected components of congested space-time blocks."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    struct,
    timestamp_seconds,
)

from roadpace import workspace
from roadpace.functions.geo import grid_index
from roadpace.functions.times import period_index
from roadpace.operators.components import connected_components
from roadpace.operators.readings import is_congested

_BLOCK_KEYS = ("slot", "grid_y", "grid_x")


def find_jams(readings: DataFrame, slot_seconds: int = 300) -> DataFrame:
    """Return one row per traffic jam: a connected component of blocks in which most readings are congested.

    A block is one time slot of a 0.001-degree grid square and is adjacent to its 26 neighbours in space and time.
    Each jam is identified by its first block.
    """
    vehicle_counts = workspace.spool(
        readings.groupBy(
            period_index("event_time", slot_seconds).alias("slot"),
            grid_index("latitude", 1_000).alias("grid_y"),
            grid_index("longitude", 1_000).alias("grid_x"),
            "id",
        ).agg(count("*").alias("readings"), count_if(is_congested()).alias("congested"))
    )
    jammed_blocks = workspace.checkpoint(
        vehicle_counts.groupBy(*_BLOCK_KEYS)
        .agg((2 * F.sum("congested") > F.sum("readings")).alias("jammed"))
        .filter("jammed")
        .select(*_BLOCK_KEYS, monotonically_increasing_id().alias("node"))
    )
    membership = jammed_blocks.join(
        connected_components(_find_adjacent_blocks(jammed_blocks)), "node", "left"
    ).select(*_BLOCK_KEYS, "node", coalesce("component", "node").alias("jam"))
    jam_stats = (
        vehicle_counts.join(membership, list(_BLOCK_KEYS))
        .groupBy("jam")
        .agg(
            F.min(struct(*_BLOCK_KEYS)).alias("first"),
            F.max("slot").alias("last_slot"),
            count_distinct("node").alias("blocks"),
            F.sum("readings").alias("readings"),
            count_distinct("id").alias("vehicles"),
        )
    )
    return jam_stats.select(
        timestamp_seconds(col("first.slot") * slot_seconds).alias("start_time"),
        "first.grid_y",
        "first.grid_x",
        timestamp_seconds((col("last_slot") + 1) * slot_seconds).alias("end_time"),
        "blocks",
        "readings",
        "vehicles",
    )


def _find_adjacent_blocks(blocks: DataFrame) -> DataFrame:
    """Return each pair of adjacent blocks once, by checking only the 13 forward neighbours of each block."""
    forward_offsets = [
        list(offset) for offset in product((-1, 0, 1), repeat=3) if offset > (0, 0, 0)
    ]
    exploded = blocks.withColumn("step", explode(lit(forward_offsets)))
    neighbours = exploded.select(
        col("node").alias("a"),
        *[
            (col(name) + col("step")[axis]).alias(name)
            for axis, name in enumerate(_BLOCK_KEYS)
        ],
    )
    return neighbours.join(
        blocks.withColumnRenamed("node", "b"), list(_BLOCK_KEYS)
    ).select("a", "b")
