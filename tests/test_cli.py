"""End-to-end CLI tests, from CSV input to points written to a local directory in place of the store."""

import json
import shutil
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from roadpace import cli
from roadpace.models.features import HOURLY_FEATURES
from roadpace.plans import speed
from roadpace.plans.catalog import discover_queries
from roadpace.plans.dataset import train_and_save_model
from roadpace.schemas import READING_FIELDS
from roadpace.sources.tables import read_snapshot
from tests import samples
from tests.samples import write_csv


def test_train_publish_and_score_from_csv_files(spark, odd_tables, tmp_path, capsys):
    history = [
        row
        for row in odd_tables["observations"]
        if "\n" not in "".join(map(str, row.values()))
    ]
    dataset_dir = samples.write_dataset(tmp_path / "dataset", observations=history)
    csv_rows = [row | {"row_id": str(row["row_id"])} for row in history]
    write_csv(tmp_path / "csv" / "a.csv", csv_rows[:400], ("row_id", *READING_FIELDS))
    write_csv(
        tmp_path / "csv" / "b.csv", csv_rows[400:], (*READING_FIELDS[::-1], "row_id")
    )

    def run_cli(command: str) -> None:
        cli.main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])

    run_cli("train-speed --history @csv --model @model")
    report = json.loads(capsys.readouterr().out)
    expected_metrics = {
        row.split: row for row in speed.regression_metrics(spark, dataset_dir).collect()
    }
    assert report["errors"]["train"]["rmse"] == pytest.approx(
        expected_metrics["train"].rmse
    )

    score_command = "score --broker @broker --model @model --checkpoint @progress --rejects @rejects --store @store"
    run_cli("publish --history @csv --broker @broker")
    run_cli(score_command)
    assert not (tmp_path / "store").exists()
    run_cli("publish --history @csv --broker @broker --clock 2025-01-06T00:00:00Z")
    run_cli(score_command)

    delivered_count = spark.read.text(f"{tmp_path}/store").count()
    rejected_count = spark.read.parquet(f"{tmp_path}/rejects").count()
    assert (
        delivered_count + rejected_count
        == speed.speed_predict(spark, dataset_dir).count()
    )


def test_query_writes_result_to_output_path(spark, odd_dir, tmp_path):
    cli.main(
        [
            "query",
            "congestion_threshold_curve",
            "--data",
            odd_dir,
            "--output",
            str(tmp_path / "curve"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "curve")).count() == 61


def test_list_queries_prints_every_query_with_description(spark, capsys):
    cli.main(["list-queries"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_queries().keys()
    assert all(description.endswith(".") for description in descriptions.values())


def test_promote_reports_both_models_and_serves_lower_rmse(
    spark, odd_dir, tmp_path, capsys
):
    common_args = (
        f"--history {odd_dir}/observations.parquet --format parquet --model {tmp_path}"
    )
    cli.main(f"train-speed-forest {common_args}".split())
    assert json.loads(capsys.readouterr().out).keys() == {"errors", "importances"}
    cli.main(
        f"promote {common_args} --messages {odd_dir}/topic_messages.parquet".split()
    )
    report = json.loads(capsys.readouterr().out)
    assert [row["model"] for row in report] == ["current", "candidate"]
    assert [row for row in report if row["serving"]] == [
        min(report, key=lambda row: row["rmse"])
    ]


def test_store_url_requires_token(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.delenv(cli.TOKEN_VARIABLE, raising=False)
    command = (
        f"deliver-points --writes {odd_dir}/point_writes.parquet --rejects {tmp_path}"
    )
    with pytest.raises(SystemExit, match=cli.TOKEN_VARIABLE):
        cli.main([*command.split(), "--store", "https://store.invalid"])


def test_training_commands_write_held_out_predictions(spark, tmp_path, capsys):
    rows = samples.history(
        samples.make_reading(n, latitude=43 + n / 100, speed_kmh=n) for n in range(40)
    )
    write_csv(
        tmp_path / "csv" / "a.csv",
        [row | {"row_id": str(row["row_id"])} for row in rows],
        ("row_id", *READING_FIELDS),
    )
    held_out_ids = [n for n in range(40) if samples.bucket(n) >= 80]
    for model_name, label_col, expected_labels in (
        ("speed", "speed_kmh", held_out_ids),
        ("congestion", "congested", [int(n < 15) for n in held_out_ids]),
    ):
        path_args = f"--history {tmp_path}/csv --model {tmp_path}/{model_name} --predictions {tmp_path}/rows"
        cli.main(f"train-{model_name} {path_args}".split())
        predictions = (
            read_snapshot(spark, f"{tmp_path}/rows").orderBy("row_id").collect()
        )
        assert [(row.row_id, row[label_col]) for row in predictions] == list(
            zip(held_out_ids, expected_labels)
        )
        assert None not in [row.prediction for row in predictions]


def test_publish_all_columns_uses_per_file_headers(spark, tmp_path):
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "a.csv").write_text(
        '\nid,lane,ts,id,\n1,"a,""b""",9,2,,surplus\n1,2\n'
    )
    (tmp_path / "csv" / "b.csv").write_text("ts\n5\n")
    options = f"--broker {tmp_path} --clock 1970-01-01T00:01:00Z --all-columns --rejects {tmp_path}/short"
    cli.main(f"publish --history {tmp_path}/csv {options}".split())

    bodies = [
        json.loads(row.value)
        for row in spark.read.parquet(f"{tmp_path}/vehicles_topic").collect()
    ]
    assert sorted(bodies, key=len) == [
        {"ts": 60},
        {"ts": 60, "id": "2", "lane": 'a,"b"', "": ""},
    ]
    assert [
        row.line for row in read_snapshot(spark, f"{tmp_path}/short").collect()
    ] == ["1,2"]


HISTORY_ARGS = "--history {data}/observations.parquet --format parquet"
LANDED_ARGS = "--landed {data}/csv_lines.parquet --format parquet"
STREAM_ARGS = "--broker {data} --topic topic_messages.parquet --start earliest --checkpoint {here}/progress"
WRITES_ARGS = "--writes {data}/point_writes.parquet --rejects {here}/rejects"
OUTPUT_ARGS = "--output {here}/out"
COMMANDS = (
    f"tune-speed {HISTORY_ARGS} --model {{here}}/out",
    f"train-per-type {HISTORY_ARGS} {OUTPUT_ARGS}",
    f"rehearse {HISTORY_ARGS} {OUTPUT_ARGS}",
    f"sketch-vehicles {HISTORY_ARGS} {OUTPUT_ARGS}",
    f"road-speeds {HISTORY_ARGS} --roads {{data}}/road_segments.parquet --origin 43.62 -100.41 --closed 1 2 {OUTPUT_ARGS}",
    f"match-trips {HISTORY_ARGS} --roads {{data}}/road_segments.parquet {OUTPUT_ARGS}",
    f"grow-dictionaries {HISTORY_ARGS} --messages {{data}}/topic_messages.parquet --through 2025-01-06 {OUTPUT_ARGS}",
    f"list-payload-keys --messages {{data}}/topic_messages.parquet {OUTPUT_ARGS}",
    f"score-with-refresh {STREAM_ARGS} {HISTORY_ARGS} --finish {OUTPUT_ARGS}",
    f"slowdowns {STREAM_ARGS} {HISTORY_ARGS} {OUTPUT_ARGS}",
    f"archive {STREAM_ARGS} --rejects {{here}}/rejects {OUTPUT_ARGS}",
    f"monitor-error {STREAM_ARGS} --model {{model}} {OUTPUT_ARGS}",
    f"dashboard lag {STREAM_ARGS} {OUTPUT_ARGS}",
    *(
        f"{name} {STREAM_ARGS} {OUTPUT_ARGS}"
        for name in ("deduplicate", "vehicle-state", "top-senders", "track-trips")
    ),
    f"dead-letters {STREAM_ARGS} --output {{here}}/letters; replay-dead-letters --letters {{here}}/letters"
    " --repairs {data}/repaired_bodies.parquet --model {model} --rejects {here}/dead --point-table {here}/out",
    f"ingest {LANDED_ARGS} --rejects {{here}}/rejects --checkpoint {{here}}/progress {OUTPUT_ARGS}",
    f"merge-history {LANDED_ARGS} {OUTPUT_ARGS}",
    f"backfill {LANDED_ARGS} --model {{model}} {OUTPUT_ARGS}",
    f"export-points {WRITES_ARGS} {OUTPUT_ARGS}",
    f"merge-points {WRITES_ARGS} {OUTPUT_ARGS}",
    f"deliver-points {WRITES_ARGS} --store {{here}}/out",
    f"downsample --points {{data}}/stored_points.parquet {OUTPUT_ARGS}",
)


def test_each_command_writes_rows(spark, data_root, tmp_path):
    source_dir = str(data_root / "sf0.001")
    dataset_dir = tmp_path / "dataset"
    for table in ("csv_lines", "topic_messages"):
        (dataset_dir / f"{table}.parquet").mkdir(parents=True)
        shutil.copy(f"{source_dir}/{table}.parquet", dataset_dir / f"{table}.parquet")
    for table in (
        "observations",
        "road_segments",
        "repaired_bodies",
        "point_writes",
        "stored_points",
    ):
        shutil.copy(f"{source_dir}/{table}.parquet", dataset_dir)
    model_path = train_and_save_model(spark, source_dir, HOURLY_FEATURES)

    def run_and_check_output(commands: str) -> bool:
        work_dir = tmp_path / commands.split()[0]
        for command in commands.format(
            data=dataset_dir, here=work_dir, model=model_path
        ).split(";"):
            cli.main(command.split())
        parquet_files, text_files = (
            (work_dir / "out").rglob(pattern) for pattern in ("*.parquet", "*.txt")
        )
        return any(pq.read_metadata(file).num_rows for file in parquet_files) or any(
            file.stat().st_size for file in text_files
        )

    with ThreadPoolExecutor(6) as pool:
        assert dict(
            zip(COMMANDS, pool.map(run_and_check_output, COMMANDS))
        ) == dict.fromkeys(COMMANDS, True)
