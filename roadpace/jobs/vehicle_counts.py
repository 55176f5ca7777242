"""Approximate distinct vehicle counts per map cell, using daily sketches that can be merged over any period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from roadpace.functions.geo import CELL_COLUMNS, cell_columns
from roadpace.functions.times import utc_date
from roadpace.sources.tables import read_partitioned, overwrite_partitions

# A theta sketch of 2**12 hashes is exact up to that many vehicles, with about 1.6% error beyond. It
# retains the smallest hashes, so duplicates and row order do not affect the estimate.
_LOG2_SKETCH_SIZE = 12

_SUMMARY_SCHEMA = "cell_y int, cell_x int, readings long, sketch binary, day date"


def save_daily_summaries(located_readings: DataFrame, path: str) -> None:
    """Save a reading count and vehicle id sketch per cell and date, overwriting the affected date partitions."""
    summaries = (
        located_readings.withColumns({**cell_columns(), "day": utc_date("event_time")})
        .groupBy(*CELL_COLUMNS, "day")
        .agg(
            count("*").alias("readings"),
            theta_sketch_agg("id", _LOG2_SKETCH_SIZE).alias("sketch"),
        )
    )
    overwrite_partitions(summaries, path, "day")


def estimate_vehicles_per_period(spark: SparkSession, path: str) -> DataFrame:
    """Return reading counts and estimated distinct vehicles per cell, for each saved date and overall ('all')."""
    summaries = read_partitioned(spark, path, _SUMMARY_SCHEMA)
    daily = summaries.select(
        *CELL_COLUMNS, col("day").cast("string").alias("period"), "readings", "sketch"
    )
    overall = summaries.groupBy(*CELL_COLUMNS, lit("all").alias("period")).agg(
        F.sum("readings").alias("readings"),
        theta_union_agg("sketch", _LOG2_SKETCH_SIZE).alias("sketch"),
    )
    return (
        daily.unionByName(overall)
        .withColumn("vehicles", theta_sketch_estimate("sketch"))
        .drop("sketch")
    )
