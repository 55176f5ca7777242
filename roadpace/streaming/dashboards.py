"""Streaming aggregations over the topic, each maintaining a table for dashboards.

Queries run in update mode, so the latest window is visible immediately and a late message updates its
window. By default no late data is dropped, and the state holds one entry per window and group. Setting
`lateness` (such as "1 day") adds a watermark, which closes older windows and evicts their state.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    percentile_approx,
    pmod,
    sqrt,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from roadpace import workspace
from roadpace.functions.aggregates import mae, rmse
from roadpace.functions.geo import CELL_COLUMNS, cell_columns, has_valid_location
from roadpace.functions.times import micros_between, millis_between, utc_date
from roadpace.functions.values import is_present
from roadpace.models.features import CONGESTED
from roadpace.models.metrics import confusion_columns
from roadpace.models.model import Model
from roadpace.operators.messages import decode_messages, parse_message_readings
from roadpace.operators.monitoring import prediction_error
from roadpace.operators.readings import (
    congestion_flag,
    all_not_null,
    is_congested,
    is_scorable,
    parse_located_readings,
)
from roadpace.operators.traffic import with_usual_speed
from roadpace.schemas import CLOCK_TOLERANCE_SECONDS, MESSAGE_KEY
from roadpace.sources.merge_table import MergeTable
from roadpace.sources.tables import read_snapshot, save_snapshot
from roadpace.streaming.runner import MicroBatch, Run
from roadpace.streaming.scoring import score_messages, start_scoring

# A slowdown is a mean speed below this fraction of the historical baseline.
SLOWDOWN_RATIO_THRESHOLD = 0.5

_VEHICLE_BUCKETS = 8
_MAX_TRACKED_SENDERS = 2_000


def is_within_clock_tolerance() -> Column:
    lag_micros = micros_between("event_time", "record_time")
    return F.abs(lag_micros) <= CLOCK_TOLERANCE_SECONDS * 1_000_000


def with_optional_watermark(
    stream_df: DataFrame, time_col: str, lateness: str | None
) -> DataFrame:
    return stream_df.withWatermark(time_col, lateness) if lateness else stream_df


def _with_window_start(windowed_df: DataFrame, output_col: str) -> DataFrame:
    """Replace `window` with its start time as `output_col`, and add the `day` partition column."""
    window_start = col("window.start")
    other_cols = [column for column in windowed_df.columns if column != "window"]
    return windowed_df.select(
        window_start.alias(output_col), *other_cols, utc_date(window_start).alias("day")
    )


def start_fleet_speed(
    messages: DataFrame,
    path: str,
    run: Run,
    lateness: str | None = None,
    window: str = "2 seconds",
) -> StreamingQuery:
    """Aggregate fleet-wide speed and congestion over short tumbling windows of record time."""
    readings_df = parse_message_readings(messages, filtered_on=["speed_kmh"]).filter(
        all_not_null("speed_kmh")
    )
    windowed_df = (
        with_optional_watermark(readings_df, "record_time", lateness)
        .groupBy(F.window("record_time", window))
        .agg(
            count("*").alias("messages"),
            count_if(is_congested()).alias("congested"),
            avg("speed_kmh").alias("mean_speed"),
            F.min("speed_kmh").alias("min_speed"),
            F.max("speed_kmh").alias("max_speed"),
        )
    )
    return run.upsert_into(
        _with_window_start(windowed_df, "window_start"), path, ["window_start"]
    )


def start_congestion_map(
    messages: DataFrame, path: str, run: Run, lateness: str | None = None
) -> StreamingQuery:
    """Aggregate congestion per grid cell over ten-minute event-time windows that slide every five minutes."""
    readings_df = parse_message_readings(messages).filter(
        has_valid_location() & all_not_null("speed_kmh") & is_within_clock_tolerance()
    )
    windowed_df = (
        with_optional_watermark(
            readings_df.withColumns(cell_columns()), "event_time", lateness
        )
        .groupBy(F.window("event_time", "10 minutes", "5 minutes"), *CELL_COLUMNS)
        .agg(
            count("*").alias("messages"),
            count_if(is_congested()).alias("congested"),
            avg("speed_kmh").alias("mean_speed"),
        )
    )
    return run.upsert_into(
        _with_window_start(windowed_df, "window_start"),
        path,
        ["window_start", *CELL_COLUMNS],
    )


def start_slowdowns(
    messages: DataFrame,
    history: DataFrame,
    path: str,
    run: Run,
    lateness: str | None = None,
) -> StreamingQuery:
    """Compare each cell's mean speed per ten-minute event-time window with a baseline from the raw `history`.

    `slowdown` flags windows far below the baseline, which distinguishes incidents from the daily rush hour.
    It is null when there is no baseline for the cell and hour. The `messages` and `history_rows` columns
    give the sample sizes behind each flag.
    """
    readings_df = parse_message_readings(messages).filter(
        has_valid_location() & all_not_null("speed_kmh") & is_within_clock_tolerance()
    )
    enriched_df = with_usual_speed(readings_df, parse_located_readings(history))
    windowed_df = (
        with_optional_watermark(enriched_df, "event_time", lateness)
        .groupBy(F.window("event_time", "10 minutes"), *CELL_COLUMNS)
        .agg(
            count("*").alias("messages"),
            avg("speed_kmh").alias("mean_speed"),
            F.max("history_rows").alias("history_rows"),
            F.max("usual_speed").alias("usual_speed"),
        )
    )
    is_slowdown = col("mean_speed") < SLOWDOWN_RATIO_THRESHOLD * col("usual_speed")
    flagged_df = windowed_df.withColumn("slowdown", is_slowdown)
    return run.upsert_into(
        _with_window_start(flagged_df, "window_start"),
        path,
        ["window_start", *CELL_COLUMNS],
    )


def start_error_monitor(
    messages: DataFrame, model_path: str, path: str, run: Run
) -> StreamingQuery:
    """Track a saved model's error on live messages per hour of record time.

    Reports RMSE and MAE for a speed model, and confusion matrix counts for a congestion classifier. Each batch's
    metrics are merged with the stored ones, so the query is stateless and never drops late data.
    """
    model = Model.load(messages.sparkSession, model_path)
    metric_exprs = (
        confusion_columns() if model.label == CONGESTED else _speed_error_aggregates()
    )

    def aggregate_hourly(scored_df: DataFrame) -> DataFrame:
        labeled_df = scored_df.filter(
            has_valid_location() & all_not_null("speed_kmh")
        ).withColumn(CONGESTED, congestion_flag())
        hourly_df = labeled_df.groupBy(F.window("record_time", "1 hour")).agg(
            count("*").alias("messages"), *metric_exprs
        )
        return _with_window_start(hourly_df, "hour_start")

    table = MergeTable(messages.sparkSession, path)
    table.create_if_missing(aggregate_hourly(score_messages(messages, model)).schema)
    return start_scoring(
        messages,
        model,
        [
            lambda scored_df, batch: table.merge(
                aggregate_hourly(scored_df), _merge_aggregates, batch.name
            )
        ],
        run,
    )


def _merge_aggregates(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge hourly metrics by summing counts and weighting means by message count."""

    def merge_metric(name: str, dtype: str) -> Column:
        if dtype == "bigint":
            return F.sum(name)
        weighted_mean = F.sum(
            col("messages") * col(name) ** (2 if name == "rmse" else 1)
        ) / F.sum("messages")
        return sqrt(weighted_mean) if name == "rmse" else weighted_mean

    metric_exprs = [
        merge_metric(name, dtype).alias(name)
        for name, dtype in changes.dtypes
        if name not in ("hour_start", "day")
    ]
    return (
        stored.unionByName(changes)
        .groupBy("hour_start", "day")
        .agg(*metric_exprs)
        .select(*changes.columns)
    )


def _speed_error_aggregates() -> list[Column]:
    return [
        avg("speed_kmh").alias("mean_speed"),
        avg("prediction").alias("mean_prediction"),
        rmse(prediction_error()).alias("rmse"),
        mae(prediction_error()).alias("mae"),
    ]


def start_lag_monitor(
    messages: DataFrame, path: str, run: Run, lateness: str | None = None
) -> StreamingQuery:
    """Track hourly ingestion lag (event time to record time), with approximate quantiles from a bounded sketch."""
    lag_ms = millis_between("event_time", "record_time")
    readings_df = parse_message_readings(messages, filtered_on=["event_time"]).filter(
        all_not_null("event_time")
    )
    hourly_df = (
        with_optional_watermark(readings_df, "record_time", lateness)
        .groupBy(F.window("record_time", "1 hour"))
        .agg(
            count("*").alias("n"),
            count_if(lag_ms > CLOCK_TOLERANCE_SECONDS * 1_000).alias("late"),
            percentile_approx(lag_ms, [0.5, 0.9, 0.99], accuracy=2_000).alias(
                "quantiles"
            ),
        )
    )
    quantile_cols = {
        name: col("quantiles")[i]
        for i, name in enumerate(("p50_ms", "p90_ms", "p99_ms"))
    }
    return run.upsert_into(
        _with_window_start(
            hourly_df.withColumns(quantile_cols).drop("quantiles"), "hour_start"
        ),
        path,
        ["hour_start"],
    )


def start_vehicle_state(messages: DataFrame, path: str, run: Run) -> StreamingQuery:
    """Upsert the latest valid reading for each vehicle. A late or replayed reading never overwrites a newer one."""
    clock_skew_micros = micros_between("record_time", "event_time")
    is_valid = (
        is_scorable()
        & has_valid_location()
        & (clock_skew_micros <= CLOCK_TOLERANCE_SECONDS * 1_000_000)
    )
    value_cols = ("type", "latitude", "longitude", "speed_kmh")
    latest = F.max(
        struct("event_time", "record_time", *MESSAGE_KEY, *value_cols)
    ).alias("latest")
    vehicles_df = (
        parse_message_readings(messages)
        .filter(is_valid)
        .groupBy("id")
        .agg(latest, count("*").alias("messages"))
    )
    state_df = vehicles_df.select("id", "latest.*", "messages").select(
        "id",
        "event_time",
        *value_cols,
        congestion_flag().alias("congested"),
        "messages",
        pmod(F.hash("id"), lit(_VEHICLE_BUCKETS)).alias("bucket"),
    )
    return run.upsert_into(state_df, path, ["id"], "bucket")


def start_top_senders(
    messages: DataFrame, path: str, run: Run, min_share: float = 0.0075
) -> StreamingQuery:
    """Maintain a snapshot of the heavy hitters: IDs that send more than `min_share` of all messages.

    The state is a single fixed-size frequent-items sketch with a count error below 0.1% of the
    total, so the default threshold reports every ID above 1% and none below 0.5%.
    """
    senders_df = decode_messages(messages).filter(is_present("id"))
    top_k = expr(f"approx_top_k(id, {_MAX_TRACKED_SENDERS}, {_MAX_TRACKED_SENDERS})")
    top_k_df = senders_df.agg(top_k.alias("top"), count("*").alias("total"))

    def save_top_senders(summary_df: DataFrame, _: MicroBatch) -> None:
        counts_df = summary_df.select(inline("top"), "total").toDF(
            "id", "messages", "total"
        )
        save_snapshot(
            counts_df.filter(col("messages") > min_share * col("total")), path
        )

    spark = messages.sparkSession
    if read_snapshot(spark, path) is None:
        save_snapshot(
            workspace.create_local_df(
                spark, [], "id string, messages long, total long"
            ),
            path,
        )
    return run.each_batch(top_k_df, [save_top_senders], "complete")
