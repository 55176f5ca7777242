"""Spatial traffic aggregations: congestion maps, hotspots, baseline speeds and nearby traffic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from roadpace import workspace
from roadpace.functions.aggregates import fraction_where
from roadpace.functions.geo import CELL_COLUMNS, cell_columns
from roadpace.functions.times import utc_date, utc_hour
from roadpace.operators.lookup import STREAMING_SALT_BUCKETS, LookupTable
from roadpace.operators.ordering import top_k_per_group
from roadpace.operators.readings import congestion_flag, is_congested
from roadpace.operators.timeline import with_trailing_aggregates

CELL_HOUR_KEYS = (*CELL_COLUMNS, "hour_of_day")

# Speeds above this magnitude are outliers, summed separately to avoid losing floating-point precision.
_OUTLIER_KMH = 1e4

# Broadcast only keys with more duplicates than this; the rest of the lookup table can be as large as the input.
_HOT_KEY_DUPLICATES = 1_000


def with_cell_hour(readings_df: DataFrame) -> DataFrame:
    return readings_df.withColumns(
        {**cell_columns(), "hour_of_day": utc_hour("event_time")}
    )


def build_congestion_map(located_df: DataFrame) -> DataFrame:
    """Compute reading and vehicle counts, mean speed and congested share per cell and hour of day."""
    return (
        with_cell_hour(located_df)
        .groupBy(*CELL_HOUR_KEYS)
        .agg(
            count("*").alias("readings"),
            count_distinct("id").alias("vehicles"),
            avg("speed_kmh").alias("mean_speed"),
            fraction_where(is_congested()).alias("congested_share"),
        )
    )


def with_usual_speed(
    readings_df: DataFrame, located_history_df: DataFrame
) -> DataFrame:
    """Add each reading's cell and hour, plus their historical mean `usual_speed` and `history_rows` count.

    The history is aggregated once, so `readings_df` may be a streaming DataFrame.
    """
    baseline_df = (
        with_cell_hour(located_history_df)
        .groupBy(*CELL_HOUR_KEYS)
        .agg(count("*").alias("history_rows"), avg("speed_kmh").alias("usual_speed"))
    )
    baseline_lookup = LookupTable.of(baseline_df, CELL_HOUR_KEYS, "history_rows")
    enriched_df = baseline_lookup.join(
        with_cell_hour(readings_df),
        ["history_rows", "usual_speed"],
        STREAMING_SALT_BUCKETS,
    )
    return enriched_df.fillna(0, ["history_rows"])


def find_hotspots(located_df: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` cells per day by number of distinct congested vehicles."""
    daily_cells_df = (
        located_df.filter(is_congested())
        .withColumns({"day": utc_date("event_time"), **cell_columns()})
        .groupBy("day", *CELL_COLUMNS)
        .agg(count_distinct("id").alias("vehicles"), count("*").alias("readings"))
    )
    ranked_df = top_k_per_group(
        daily_cells_df, "day", [desc("vehicles"), desc("readings"), *CELL_COLUMNS], k
    )
    return ranked_df.select("day", "position", *CELL_COLUMNS, "vehicles", "readings")


def compute_speed_quantiles(readings_df: DataFrame) -> DataFrame:
    """Estimate p15, p50 and p85 speed per type and hour of day using a mergeable quantile sketch."""
    quantiles_df = readings_df.groupBy(
        "type", utc_hour("event_time").alias("hour_of_day")
    ).agg(
        count("*").alias("n"),
        percentile_approx("speed_kmh", [0.15, 0.5, 0.85], accuracy=1_000).alias(
            "quantiles"
        ),
    )
    quantile_cols = {
        name: col("quantiles")[i] for i, name in enumerate(("p15", "p50", "p85"))
    }
    return quantiles_df.withColumns(quantile_cols).drop("quantiles")


def compute_nearby_speed(
    located_df: DataFrame, window_seconds: int = 1_800
) -> DataFrame:
    """For each reading, aggregate other vehicles' readings in its cell over the preceding `window_seconds`.

    To avoid a pairwise self-join, the vehicle's own trailing totals are subtracted from the cell's.
    Both are pre-aggregated to one row per timestamp, so busy cells and duplicates do not inflate
    the windows. The results are joined back with hot keys broadcast to avoid skew.
    """
    readings_df = workspace.spool(
        located_df.withColumns(cell_columns()).select(
            "row_id", *CELL_COLUMNS, "id", "event_time", "speed_kmh"
        )
    )
    speed = col("speed_kmh")
    is_outlier = F.abs(speed) > _OUTLIER_KMH
    metric_exprs = {
        "readings": lit(1),
        "congested": congestion_flag(),
        "speed": when(is_outlier, 0.0).otherwise(speed),
        "outsized": is_outlier.cast("int"),
        "outsized_speed": when(is_outlier, speed).otherwise(0.0),
    }

    def compute_trailing_totals(group_keys: list[str], output_col: str) -> DataFrame:
        per_timestamp_df = readings_df.groupBy(*group_keys, "event_time").agg(
            count("*").alias("copies"),
            *[F.sum(expr).alias(metric) for metric, expr in metric_exprs.items()],
        )
        sums = {metric: col(metric) for metric in metric_exprs}
        trailing_df = with_trailing_aggregates(
            per_timestamp_df,
            group_keys,
            "event_time",
            window_seconds,
            sums=sums,
            include_instant=False,
        )
        return trailing_df.select(
            *group_keys, "event_time", "copies", struct(*metric_exprs).alias(output_col)
        )

    cell_totals_df = compute_trailing_totals([*CELL_COLUMNS], "everyone").drop("copies")
    joined_totals_df = compute_trailing_totals([*CELL_COLUMNS, "id"], "own").join(
        cell_totals_df, [*CELL_COLUMNS, "event_time"]
    )
    neighbour_totals = {
        metric: F.expr(f"everyone.{metric} - own.{metric}") for metric in metric_exprs
    }
    speed_sum = neighbour_totals["speed"] + when(
        neighbour_totals["outsized"] > 0, neighbour_totals["outsized_speed"]
    ).otherwise(0)
    output_cols = {
        "neighbours": neighbour_totals["readings"],
        "congested_neighbours": neighbour_totals["congested"],
        "nearby_speed": try_divide(speed_sum, neighbour_totals["readings"]),
    }
    join_keys = [*CELL_COLUMNS, "id", "event_time"]
    lookup_df = joined_totals_df.withColumns(output_cols).select(
        *join_keys, "copies", *output_cols
    )
    enriched_df = LookupTable.of(
        lookup_df, join_keys, "copies", workspace.spool
    ).join_shuffled(readings_df, list(output_cols), hot_above=_HOT_KEY_DUPLICATES)
    return enriched_df.select("row_id", *output_cols)
