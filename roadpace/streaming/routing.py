"""Row-level streams that decode, archive, reject, deduplicate or enrich messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    current_timestamp,
    lit,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from roadpace.functions.geo import CELL_COLUMNS, has_valid_location
from roadpace.functions.times import utc_date, format_utc_timestamp
from roadpace.operators.messages import parse_message_readings, unscorable_reason
from roadpace.operators.readings import (
    TYPED_FIELDS,
    all_not_null,
    is_complete,
    is_scorable,
    parse_located_readings,
)
from roadpace.operators.traffic import with_usual_speed
from roadpace.schemas import MESSAGE_KEY
from roadpace.streaming.runner import MicroBatch, Run
from roadpace.streaming.sinks import ParquetSink

READING_DEDUP_KEY = ("id", "event_time", "type", "latitude", "longitude", "speed_kmh")

# To avoid skew, copies of a reading are deduplicated within this many salt buckets before the final deduplication.
_SALT_BUCKETS = 64


def record_date() -> Column:
    return utc_date("record_time").alias("record_date")


def decoded(messages: DataFrame) -> DataFrame:
    """Parse every message into a typed reading, with its record time as a timestamp and as a UTC string."""
    return parse_message_readings(messages, filtered_on=()).select(
        *MESSAGE_KEY,
        "record_time",
        format_utc_timestamp("record_time").alias("datetime"),
        *TYPED_FIELDS,
    )


def select_dead_letters(messages: DataFrame) -> DataFrame:
    """Return the unscorable messages with their rejection reason and raw body."""
    readings = parse_message_readings(messages).filter(~is_scorable())
    return readings.select(
        *MESSAGE_KEY,
        "record_time",
        unscorable_reason().alias("reason"),
        "value",
        record_date(),
    )


def start_dead_letters(messages: DataFrame, path: str, run: Run) -> StreamingQuery:
    return run.append_to(select_dead_letters(messages), path, "record_date")


def start_archive(
    messages: DataFrame, archive_path: str, rejects_path: str, run: Run
) -> StreamingQuery:
    """Archive complete messages as typed rows by event date, and write the rest as raw rejects by record date."""
    archive_sink = ParquetSink(archive_path, "event_date")
    rejects_sink = ParquetSink(rejects_path, "record_date")
    flagged_df = parse_message_readings(messages).select(
        *MESSAGE_KEY,
        "record_time",
        *TYPED_FIELDS,
        is_complete().alias("complete"),
        when(~is_complete(), col("value")).alias("value"),
    )

    def select_complete(df: DataFrame) -> DataFrame:
        event_date = utc_date("event_time").alias("event_date")
        return df.filter("complete").select(
            *MESSAGE_KEY, "record_time", *TYPED_FIELDS, event_date
        )

    def select_rejects(df: DataFrame) -> DataFrame:
        return df.filter(~col("complete")).select(
            *MESSAGE_KEY, "record_time", "id", "value", record_date()
        )

    def write_archive(df: DataFrame, batch: MicroBatch) -> None:
        archive_sink(select_complete(df), batch)

    def write_rejects(df: DataFrame, batch: MicroBatch) -> None:
        rejects_sink(select_rejects(df), batch)

    archive_sink.declare(select_complete(flagged_df))
    rejects_sink.declare(select_rejects(flagged_df))
    return run.each_batch(flagged_df, [write_archive, write_rejects])


def count_archived_messages(
    spark: SparkSession, archive_path: str, rejects_path: str
) -> DataFrame:
    """Count messages and distinct vehicles per day in the archive and rejects tables."""
    archive_df = (
        ParquetSink(archive_path).read(spark).select(lit("archive"), "event_date", "id")
    )
    rejects_df = (
        ParquetSink(rejects_path)
        .read(spark)
        .select(lit("rejects"), "record_date", "id")
    )
    combined_df = archive_df.union(rejects_df).toDF("destination", "day", "id")
    return combined_df.groupBy("destination", "day").agg(
        count("*").alias("messages"), count_distinct("id").alias("vehicles")
    )


def flag_first_seen(
    stream: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """In update mode, emit one row per key in the micro-batch, with `is_new` set if no earlier batch had the key.

    Unlike `dropDuplicates`, an aggregation combines duplicates before the shuffle, so a hot key
    does not overload one task. The current timestamp is fixed per micro-batch, including on replay.
    """
    timestamped_df = stream.withColumn("batch_time", current_timestamp())
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    return timestamped_df.groupBy(*keys).agg(is_new, *aggregates)


def start_deduplication(
    messages: DataFrame, path: str, run: Run, within: str | None = None
) -> StreamingQuery:
    """Write each distinct scorable reading once to a `ParquetSink`.

    By default state never expires, so duplicates are dropped however far apart they arrive. Setting `within`
    (such as "2 days") bounds the state with a watermark: a reading expires after that much record time, and
    messages older than the watermark are dropped. In both modes, no single task receives all copies of a reading.
    """
    salt = pmod(xxhash64(*MESSAGE_KEY), lit(_SALT_BUCKETS)).alias("lane")
    readings = (
        parse_message_readings(messages)
        .filter(is_scorable())
        .select("record_time", *READING_DEDUP_KEY, salt)
    )
    if within:
        watermarked_df = readings.withWatermark("record_time", within)
        partially_deduped_df = watermarked_df.dropDuplicatesWithinWatermark(
            [*READING_DEDUP_KEY, "lane"]
        )
        deduped_df = partially_deduped_df.dropDuplicatesWithinWatermark(
            list(READING_DEDUP_KEY)
        )
    else:
        deduped_df = flag_first_seen(readings, READING_DEDUP_KEY).filter("is_new")
    deduped_df = deduped_df.select(*READING_DEDUP_KEY)
    sink = ParquetSink(path)
    sink.declare(deduped_df)
    return run.each_batch(deduped_df, [sink], "update")


def against_usual(messages: DataFrame, history: DataFrame) -> DataFrame:
    """Enrich each live reading with the historical mean speed for its cell and hour, computed once at startup."""
    readings = parse_message_readings(messages).filter(
        has_valid_location() & all_not_null("event_time", "speed_kmh")
    )
    enriched_df = with_usual_speed(readings, parse_located_readings(history))
    return enriched_df.select(
        *MESSAGE_KEY, *CELL_COLUMNS, "speed_kmh", "history_rows", "usual_speed"
    )
