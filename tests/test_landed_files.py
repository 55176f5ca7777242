"""Tests for the jobs that ingest, merge and backfill from landed CSV files."""

from pathlib import Path

from roadpace import schemas
from roadpace.jobs import landed_files
from roadpace.models.features import HOURLY_FEATURES
from roadpace.plans.dataset import train_and_save_model
from roadpace.schemas import READING_FIELDS
from roadpace.sources.merge_table import MergeTable
from tests import samples
from tests.samples import format_csv_line, make_reading, write_csv

SECONDS_PER_DAY = 86_400


def make_csv_lines_df(spark, rows, file_id):
    lines = [
        format_csv_line(READING_FIELDS),
        *(format_csv_line([row[name] for name in READING_FIELDS]) for row in rows),
    ]
    records = [
        {"file_id": file_id, "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, 1)
    ]
    return samples.make_df(spark, records, schemas.CSV_LINES)


def test_ingest_processes_each_file_once_and_quarantines_with_reasons(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    table_path, quarantine_path, checkpoint_path = (
        str(tmp_path / name) for name in ("table", "quarantine", "checkpoint")
    )

    def ingest():
        return landed_files.ingest(
            spark, str(landing_dir), table_path, quarantine_path, checkpoint_path
        )

    write_csv(
        landing_dir / "a.csv",
        [
            make_reading(),
            make_reading(SECONDS_PER_DAY, speed_kmh=3),
            make_reading(pos=None, timestamp="bad"),
        ],
    )
    assert ingest() == {"accepted": 2, "missing_field": 1}
    later_readings = [
        make_reading(),
        make_reading(timestamp="bad", latitude="x"),
        make_reading(latitude="x"),
    ]
    write_csv(landing_dir / "b.csv", later_readings, landed=1_700_000_100)
    assert ingest() == {"accepted": 1, "bad_time": 1, "bad_number": 1}
    assert ingest() == {}

    rows = landed_files.read_ingested(spark, table_path, quarantine_path).collect()
    assert len({(row.file_id, row.line_no) for row in rows}) == len(rows) == 6
    assert all(
        ("bad" in row.line or ",x," in row.line)
        for row in rows
        if row.status != "accepted"
    )
    partition_dirs = {path.name for path in Path(table_path).glob("event_date=*")}
    assert partition_dirs == {"event_date=2025-01-06", "event_date=2025-01-07"}


def test_merge_is_idempotent_order_independent_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    table_path = str(tmp_path)
    history = [
        make_reading(speed_kmh=1),
        make_reading(5, speed_kmh=2),
        make_reading(5, speed_kmh=3),
        make_reading(SECONDS_PER_DAY, speed_kmh=4),
    ]
    newer_df = make_csv_lines_df(
        spark,
        [
            make_reading(speed_kmh=20),
            make_reading(9, speed_kmh=21),
            make_reading(5, speed_kmh="x"),
        ],
        file_id=2,
    )
    older_df = make_csv_lines_df(
        spark, [make_reading(speed_kmh=10), make_reading(9, speed_kmh=11)], file_id=1
    )

    landed_files.merge_history(
        samples.make_df(spark, samples.history(history), schemas.HISTORY), table_path
    )
    unaffected_partition = MergeTable(spark, table_path).partitions["2025-01-07"]
    for lines_df in (newer_df, older_df, newer_df):
        landed_files.merge_lines(lines_df, table_path)
        merged_rows = (
            landed_files.read_merged_history(spark, table_path)
            .orderBy("event_time")
            .collect()
        )
        assert [(row.speed_kmh, row.origin) for row in merged_rows] == [
            (20, "updated"),
            (3, "kept"),
            (21, "inserted"),
            (4, "kept"),
        ]
    assert (
        MergeTable(spark, table_path).partitions["2025-01-07"] == unaffected_partition
    )


def test_backfill_overwrites_only_scored_date_partitions(spark, odd_dir, tmp_path):
    model_path = train_and_save_model(spark, odd_dir, HOURLY_FEATURES)
    table_path = str(tmp_path / "scores")
    landed_files.backfill_scores(
        make_csv_lines_df(
            spark, [make_reading(id="old"), make_reading(SECONDS_PER_DAY, id="kept")], 1
        ),
        model_path,
        table_path,
    )
    replacement_df = make_csv_lines_df(
        spark, [make_reading(id="new"), make_reading(latitude="x")], 2
    )
    for _ in range(2):
        assert sorted(
            row.id
            for row in landed_files.backfill_scores(
                replacement_df, model_path, table_path
            ).collect()
        ) == ["kept", "new"]
