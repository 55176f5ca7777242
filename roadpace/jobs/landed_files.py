"""Jobs that validate newly landed CSV files, merge them into the history, or score them."""

import logging
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from roadpace import schemas, workspace
from roadpace.functions.times import utc_date
from roadpace.models.model import Model
from roadpace.operators.readings import (
    TYPED_FIELDS,
    parse_complete_readings,
    congestion_flag,
    all_not_null,
    is_complete,
    parse_readings,
)
from roadpace.schemas import LINE_KEY, MEASURES
from roadpace.sources.csv_files import number_lines, scan_lines, text_columns
from roadpace.sources.csv_records import join_records
from roadpace.sources.merge_table import MergeTable
from roadpace.sources.tables import read_partitioned, overwrite_partitions
from roadpace.streaming.runner import MicroBatch, Run
from roadpace.streaming.sinks import ParquetSink

log = logging.getLogger(__name__)

ACCEPTED = "accepted"


def line_status() -> Column:
    """Return 'accepted' for a complete reading, otherwise the first applicable rejection reason."""
    return (
        when(is_complete(), ACCEPTED)
        .when(~col("all_fields"), "missing_field")
        .when(~all_not_null("event_time"), "bad_time")
        .otherwise("bad_number")
    )


def ingest(
    spark: SparkSession,
    landing_path: str,
    table: str,
    quarantine_path: str,
    checkpoint: str,
    as_line_tables: bool = False,
    multiline: bool = True,
    stray_after: int | None = None,
) -> Counter[str]:
    """Ingest the files that have landed since the last run and return line counts by status.

    Complete readings are typed and written to `table`, partitioned by event date. Other lines go to
    `quarantine_path` with their raw text and rejection reason. `checkpoint` tracks processed files.
    `landing_path` contains CSV files or, with `as_line_tables`, Parquet tables of the numbered lines of
    whole files. With `multiline`, quoted CSV values may span lines. `stray_after` limits how many, so an
    unclosed quote affects only its own line rather than the rest of its file or the whole run.
    """
    accepted_sink = ParquetSink(table, "event_date")
    quarantine_sink = ParquetSink(quarantine_path)
    counts: Counter[str] = Counter()

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        lines = batch_df if as_line_tables else number_lines(batch_df)
        if multiline and not as_line_tables:
            lines = join_records(lines, stray_after=stray_after)
        readings = parse_readings(scan_lines(lines)).withColumn("status", line_status())
        lineage_cols = [name for name in lines.columns if name != "line"]
        with workspace.cached(readings):
            valid_df = readings.filter(col("status") == ACCEPTED).select(
                *lineage_cols,
                *TYPED_FIELDS,
                congestion_flag().alias("congested"),
                utc_date("event_time").alias("event_date"),
            )
            accepted_sink(valid_df, batch)
            quarantine_sink(
                readings.filter(col("status") != ACCEPTED).select(
                    *lineage_cols, "status", "line"
                ),
                batch,
            )
            counts.update(dict(readings.groupBy("status").count().collect()))

    if as_line_tables:
        stream = spark.readStream.schema(schemas.CSV_LINES).parquet(landing_path)
    else:
        stream = spark.readStream.text(landing_path).select(*text_columns())
    Run(checkpoint).each_batch(stream, [process_batch]).awaitTermination()
    log.info(
        "accepted %d lines and quarantined %d",
        counts[ACCEPTED],
        counts.total() - counts[ACCEPTED],
    )
    return counts


def read_ingested(spark: SparkSession, table: str, quarantine_path: str) -> DataFrame:
    """Read every line processed by `ingest`, accepted or quarantined, with its `status`."""
    accepted_df = ParquetSink(table).read(spark).withColumn("status", lit(ACCEPTED))
    return accepted_df.unionByName(
        ParquetSink(quarantine_path).read(spark), allowMissingColumns=True
    )


def merge_history(history: DataFrame, table_path: str) -> None:
    """Upsert raw history into a table keyed by id and event time. Later rows take precedence."""
    _merge(parse_complete_readings(history), table_path)


def merge_lines(lines: DataFrame, table_path: str) -> None:
    """Upsert landed lines into the merged history table. They override history rows and earlier lines.

    Each stored reading retains its lineage, so merges are idempotent and order-independent. Only the
    date partitions present in `lines` are rewritten.
    """
    _merge(parse_complete_readings(scan_lines(lines)), table_path)


def _merge(readings: DataFrame, table_path: str) -> None:
    lineage_cols = [
        col(name) if name in readings.columns else lit(None).cast("long").alias(name)
        for name in (*LINE_KEY, "row_id")
    ]
    changes = readings.select(
        utc_date("event_time").alias("day"), *TYPED_FIELDS, *lineage_cols
    )
    MergeTable(readings.sparkSession, table_path).merge(changes, _upsert_readings)


def _upsert_readings(stored: DataFrame, changes: DataFrame) -> DataFrame:
    latest_record = F.max(struct(*LINE_KEY, "row_id", "type", *MEASURES)).alias(
        "newest"
    )
    deduplicated_df = (
        stored.unionByName(changes)
        .groupBy("day", "id", "event_time")
        .agg(latest_record, F.max("row_id").alias("row_id"))
    )
    latest_cols = [
        col("newest")[name].alias(name) for name in ("type", *MEASURES, *LINE_KEY)
    ]
    return deduplicated_df.select("day", "event_time", "id", *latest_cols, "row_id")


def read_merged_history(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the merged readings with an `origin` column: 'kept' (unchanged history), 'inserted' or 'updated'."""
    origin = (
        when(~all_not_null("file_id"), "kept")
        .when(all_not_null("row_id"), "updated")
        .otherwise("inserted")
    )
    return MergeTable(spark, table_path).read().withColumn("origin", origin)


def backfill_scores(lines: DataFrame, model_path: str, table_path: str) -> DataFrame:
    """Score landed lines with a saved model, write them to a table partitioned by event date, and return the table.

    Partitions that receive scores are fully overwritten; all others are left unchanged.
    """
    spark = lines.sparkSession
    scored = Model.load(spark, model_path).score(parse_readings(scan_lines(lines)))
    output_df = scored.select(
        *LINE_KEY,
        "id",
        "speed_kmh",
        "prediction",
        utc_date("event_time").alias("event_date"),
    )
    overwrite_partitions(output_df, table_path, "event_date")
    return read_partitioned(spark, table_path, output_df.schema)
