"""Data quality checks: field validity, duplicates, offset gaps, clock skew, feature drift and motion faults."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    least,
    lit,
    log,
    struct,
    when,
)

from roadpace import workspace
from roadpace.functions.aggregates import has_multiple_values
from roadpace.functions.times import millis_between, parse_time
from roadpace.functions.values import is_present, null_if_empty, parse_number
from roadpace.operators.fence import with_pushdown_barrier
from roadpace.operators.ordering import (
    with_range_blocks,
    with_value_positions,
    with_running_max,
)
from roadpace.operators.readings import all_not_null, get_latest_per_instant
from roadpace.operators.trips import legs
from roadpace.schemas import CLOCK_TOLERANCE_SECONDS, MESSAGE_KEY, READING_FIELDS


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min and max of each column as numbers, in one pass."""
    summaries = ", ".join(
        f"struct('{name}' AS column_name, count({name}) AS n, avg({name}) AS mean, stddev_samp({name}) AS stddev, "
        f"double(min({name})) AS minimum, double(max({name})) AS maximum)"
        for name in columns
    )
    return df.agg(expr(f"array({summaries}) AS summaries")).select(inline("summaries"))


def profile_field_quality(raw_df: DataFrame) -> DataFrame:
    """Count the missing, unparsable and valid values in each of the ten raw string fields."""
    parsers = {"timestamp": parse_time, "id": null_if_empty, "type": null_if_empty}
    parsed_df = raw_df.withColumns(
        {
            f"{name}_value": parsers.get(name, parse_number)(name)
            for name in READING_FIELDS
        }
    )
    count_exprs = ", ".join(
        f"struct('{name}' AS field, count_if(`{name}` != '') AS n_present, count({name}_value) AS n_valid)"
        for name in READING_FIELDS
    )
    counts_df = parsed_df.agg(
        count("*").alias("n"), expr(f"array({count_exprs}) AS fields")
    ).select("n", inline("fields"))
    return counts_df.selectExpr(
        "field",
        "n - n_present AS n_missing",
        "n_present - n_valid AS n_invalid",
        "n_valid",
    )


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Keep one reading per vehicle and event time, with the number of `copies` and a `conflicting` flag."""
    has_conflict = has_multiple_values("type", "latitude", "longitude", "speed_kmh")
    return get_latest_per_instant(
        readings,
        ["speed_kmh"],
        count("*").alias("copies"),
        has_conflict.alias("conflicting"),
    )


def reconcile(raw_history: DataFrame, decoded_messages: DataFrame) -> DataFrame:
    """Count each vehicle's event times found only in the history, only in the topic, or in both."""

    def extract_event_keys(raw_df: DataFrame, in_topic: bool) -> DataFrame:
        keys_df = raw_df.filter(is_present("id")).select(
            "id",
            parse_time("timestamp").alias("event_time"),
            lit(in_topic).alias("in_topic"),
        )
        return with_pushdown_barrier(keys_df, ["event_time"]).filter(
            all_not_null("event_time")
        )

    events_df = (
        extract_event_keys(raw_history, False)
        .unionByName(extract_event_keys(decoded_messages, True))
        .groupBy("id", "event_time")
        .agg(
            bool_or(~col("in_topic")).alias("stored"),
            count_if("in_topic").alias("messages"),
        )
    )
    is_stored = col("stored")
    is_sent = col("messages") > 0
    return events_df.groupBy("id").agg(
        count_if(~is_sent).alias("history_only"),
        count_if(~is_stored).alias("topic_only"),
        count_if(is_stored & is_sent).alias("in_both"),
        (F.sum("messages") - count_if(is_sent)).alias("resent"),
    )


def audit_partitions(messages: DataFrame) -> DataFrame:
    """Report offset gaps and out-of-order record timestamps for each topic partition."""
    offset = col("topic_offset")
    running_max_df = with_running_max(
        with_range_blocks(messages.select(*MESSAGE_KEY, "timestamp"), MESSAGE_KEY),
        ["topic_partition"],
        "topic_offset",
        {"previous_offset": "topic_offset", "latest_time": "timestamp"},
    )
    is_out_of_order = col("timestamp") < col("latest_time")
    lateness_ms = when(
        is_out_of_order, millis_between("timestamp", "latest_time")
    ).otherwise(0)
    return running_max_df.groupBy("topic_partition").agg(
        count("*").alias("messages"),
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
        count_if(offset - col("previous_offset") > 1).alias("gaps"),
        (F.max(offset) - F.min(offset) + 1 - count("*")).alias("missing_offsets"),
        count_if(is_out_of_order).alias("out_of_order"),
        F.max(lateness_ms).alias("max_disorder_ms"),
    )


def compute_clock_skew(readings: DataFrame) -> DataFrame:
    """Compute each vehicle's exact median message lag and count its future-dated and stale messages.

    Retries and replays delay individual messages. A median far from zero indicates a skewed tracker
    clock, or a vehicle whose messages arrive only through replays.
    """
    lag = millis_between("event_time", "record_time").alias("lag_ms")
    lag_counts = (
        readings.filter(all_not_null("id", "event_time")).groupBy("id", lag).count()
    )
    tolerance_ms = CLOCK_TOLERANCE_SECONDS * 1_000
    return (
        with_value_positions(lag_counts, ["id"], "lag_ms")
        .groupBy("id")
        .agg(
            F.sum("count").alias("messages"),
            expr(f"sum(IF(lag_ms < -{tolerance_ms}, count, 0))").alias("future_dated"),
            expr(f"sum(IF(lag_ms > {tolerance_ms}, count, 0))").alias("stale"),
            expr("min(IF(2 * through >= total, lag_ms, NULL))").alias("median_lag_ms"),
        )
    )


def compute_feature_drift(
    history: DataFrame, live: DataFrame, features: Mapping[str, Column], bins: int = 10
) -> DataFrame:
    """Compute each feature's population stability index (PSI), binned at the history's exact quantiles.

    The history is scanned once: the same value counts provide both the cut points and the bin counts.
    """
    feature_structs = array(
        *[
            struct(lit(name).alias("feature"), value.cast("double").alias("value"))
            for name, value in features.items()
        ]
    )
    value_counts = (
        history.select(inline(feature_structs)).groupBy("feature", "value").count()
    )
    cumulative_counts = with_value_positions(value_counts, ["feature"], "value")

    def quantile_index(position_col: str) -> Column:
        return least(expr(f"{position_col} * {bins} div total"), lit(bins - 1))

    # Repeat a value as a cut point for each quantile boundary within its rank range.
    num_boundaries = (quantile_index("through") - quantile_index("before")).cast("int")
    cut_points = cumulative_counts.select(
        "feature", explode(array_repeat("value", num_boundaries))
    ).collect()

    bin_exprs = {name: "0" for name in features}
    for feature, cut_point in cut_points:
        bin_exprs[feature] += f" + int(value > double('{cut_point!r}'))"
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {bin_expr}" for name, bin_expr in bin_exprs.items()
    )
    bin_number = expr(f"CASE feature {when_clauses} END")

    schema = "feature string, bin int, history_rows long, live_rows long"
    empty_bin_rows = [
        (name, bin_index, 0, 0)
        for name in features
        for bin_index in range(bins)
        if cut_points
    ]
    empty_bins = workspace.create_local_df(history.sparkSession, empty_bin_rows, schema)
    history_bins = cumulative_counts.select("feature", bin_number, "count", lit(0))
    live_values = live.filter(lit(bool(cut_points))).select(inline(feature_structs))
    bin_counts = (
        empty_bins.union(history_bins)
        .union(live_values.select("feature", bin_number, lit(0), lit(1)))
        .groupBy("feature", "bin")
        .agg(
            F.sum("history_rows").alias("history_rows"),
            F.sum("live_rows").alias("live_rows"),
        )
    )

    feature = Window.partitionBy("feature")
    p, q = [
        (col(count_col) + 1) / (F.sum(count_col).over(feature) + bins)
        for count_col in ("history_rows", "live_rows")
    ]
    return bin_counts.withColumn("psi", (q - p) * log(q / p)).withColumn(
        "psi", F.sum("psi").over(feature)
    )


def find_motion_faults(located_readings: DataFrame) -> DataFrame:
    """Find position jumps and odometer decreases since the vehicle's previous reading, one row per reading and fault."""
    faults = array(
        when(col("jumped"), "position_jump"),
        when(col("odometer") < col("previous.odometer"), "odometer_back"),
    )
    faults_df = legs(located_readings, ["odometer"]).select(
        "row_id",
        explode(faults).alias("fault"),
        "id",
        col("previous.row_id").alias("previous_row_id"),
        col("leg_ms").alias("gap_ms"),
    )
    return faults_df.filter(all_not_null("fault"))
